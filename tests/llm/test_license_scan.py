"""Licence templates against regular expressions over the words of the texts."""

from __future__ import annotations

import random
import re

import pytest

from staybook.llm.license_scan import PHRASES, TEMPLATES, compile_template, match_template, scan_licenses, word_hashes


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def pattern(markup):
    """The template as a regular expression over words that each end in one space."""
    out = ""
    for part in re.split(r"(<<.*?>>)", markup, flags=re.S):
        if part == "<<beginOptional>>":
            out += "(?:"
        elif part == "<<endOptional>>":
            out += ")?"
        elif part.startswith("<<"):
            out += r"(?:\S+ ){%s,%s}" % tuple(re.findall(r'words="(\d+)-(\d+)"', part)[0])
        else:
            out += "".join(re.escape(w) + " " for w in words(part))
    return out


def test_automaton_accepts_what_the_expression_accepts():
    pick = random.Random(3)
    var = '<<var;name="x";words="%d-%d">>'
    for _ in range(300):
        part = lambda: pick.choice(["a b", "b", "c", "a", var % pick.choice([(0, 1), (1, 3), (2, 2)]), "<<beginOptional>>b <<beginOptional>>a<<endOptional>><<endOptional>>"])
        markup = f"{part()} {part()} a c {part()} {part()}"
        text = [pick.choice("abc") for _ in range(14)]
        got = match_template(compile_template("x", markup), word_hashes(" ".join(text)))
        spans = [(i, j) for i in range(15) for j in range(i, 15) if re.fullmatch(pattern(markup), "".join(w + " " for w in text[i:j]))]
        assert {j for _, j in got} <= {j for _, j in spans}
        earliest = {j: min(i for i, end in spans if end == j) for _, j in spans}
        assert dict(got) == {i: max(j for j, start in earliest.items() if start == i) for i in earliest.values()}


def test_scan_of_mixed_texts(spark):
    # Notices and a holder's name made up for the test.
    grant = re.sub(r"<<var.*?>>", "this small tool", re.sub(r"<<(begin|end)Optional>>", "", TEMPLATES["mit-text"][0]))
    texts = [
        None, "", "...", "A text on trees, without any license.",
        "Old note. Released under the MIT License.",
        "Licensed under the Apache License, Version 2.0. The MIT-license and the apache\nLICENSE differ.",
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
        "general public", "license", "Copyright Ann Doe. " + grant, grant.replace("merge", "merge often"), "word " * 30_000 + "mit license",
    ]
    rows = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, accepted string")
    got = {r.doc_id: r for r in scan_licenses(rows.repartition(3)).collect()}
    for k, text in enumerate(texts):
        own = words(text)
        want = [(label, i) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        assert got[k].text == text and got[k].n_words == len(own)
        assert sorted((s.label, s.start) for s in got[k].named) == sorted(want)
    labels = {k: {s.label for s in r.accepted} for k, r in got.items()}
    found = {4: {"mit-notice"}, 5: {"apache-notice"}, 6: {"gpl-notice"}, 7: {"cc-notice"}, 10: {"mit-text"}}
    assert labels == {k: found.get(k, set()) for k in range(len(texts))}
    assert [got[k].n_covered for k in (3, 4, 7, 12)] == [0, 5, 7, 2]
    assert scan_licenses(rows.limit(0)).count() == 0


@pytest.mark.parametrize("markup", ["one <<beginOptional>>two three<<endOptional>>", "two words <<beginOptional>>open", "two words <<other>>"])
def test_unusable_templates_are_refused(markup):
    with pytest.raises(ValueError):
        compile_template("x", markup)
