"""Texts are split into words a group at a time; the texts are made up for the test."""

from __future__ import annotations

from salescope.llm import language_crf


def test_only_one_group_of_texts_is_split_at_a_time(monkeypatch):
    split = []

    class Text(str):
        def lower(self) -> str:
            split.append(self)
            return super().lower()

    model = language_crf.fit([("the cat and the dog", "en"), ("el gato y el perro", "es")] * 20)
    texts = [Text("the cat sleeps"), Text("el perro duerme"), None, Text(" ")] * 5
    whole = {i: int(mean.argmax()) for i, mean, _ in language_crf.label_texts(texts, model)}
    assert whole == {i: i % 4 for i in range(20) if i % 4 < 2}
    monkeypatch.setattr(language_crf, "GROUP_WORDS", 6)
    split.clear()
    results = language_crf.label_texts(texts, model)
    first = next(results)
    assert len(split) <= 3
    assert {i: int(mean.argmax()) for i, mean, _ in [first, *results]} == whole
