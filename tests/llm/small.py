"""Odd rows that every corpus operator must take."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "The river bends twice before the mill, and {} boats wait there for the evening tide to turn. "
#: Made up: nulls in any column, empty and blank texts, ties, and a text without spaces.
ODD = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4), (4, "one", None, "b", 3), (5, "same words here " * 40, "en", "b", 1),
       (6, "same words here " * 40, "en", None, 1), (7, "é" * 5000, "fr", "c", 5000), (None, "no id at all", "en", "a", 3),
       (8, "".join(PROSE.format(i) for i in range(60)), "en", "a", 1), (9, "".join(PROSE.format(i * 7) for i in range(60)), "en", "c", 1)]
