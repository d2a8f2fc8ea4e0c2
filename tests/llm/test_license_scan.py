"""Licence notices planted in made-up text are found, and nothing else is."""

import random
import re

from campusflow.llm import license_scan

WORDS = "river stone under the license of a quiet public morning version general copy granted any person".split()


def test_finds_every_planted_notice(spark):
    rng = random.Random(5)
    rows, want = [], {}
    notices = [(name, text) for name, texts in license_scan.NOTICES.items() for text in texts]
    for i in range(400):
        filler = [" ".join(rng.choices(WORDS, k=rng.randrange(300))) for _ in range(2)]
        name, text = rng.choice(notices)
        if i % 4 == 0:
            rows.append((i, " ".join(filler)))
            continue
        if i % 4 == 1 and len(text.split()) >= 25:  # an edited word costs five of the shingles
            text = text.replace("any person", "each person").replace("the License at", "the text at")
        rows.append((i, f"{filler[0]}\n{text.upper() if i % 4 == 2 else text}.\n{filler[1]}"))
        want[i] = name
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = license_scan.scan_licenses(frame).collect()
    assert {r.doc_id: r.license for r in found} == want
    assert len(found) == len(want)


def test_places_and_odd_rows(spark):
    text = "É so. Released under the MIT License. End"
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, text), (4, "Released under the"), (5, "word " * 200_000 + text)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as license", "2 as start")
    found = license_scan.scan_licenses(frame).collect()
    assert sorted((r.doc_id or 0 for r in found)) == [0, 1, 1, 5]
    for r in found:
        data = ("word " * 200_000 * (r.doc_id == 5) + text).encode()
        assert data[r.start:r.stop] == b"Released under the MIT License" and r.containment == 1
    assert license_scan.scan_licenses(frame.where("false")).collect() == []


def test_enough_bands_for_the_worst_window():
    index = license_scan.NoticeIndex(license_scan.NOTICES)
    for size, (width, step, bands) in index.sizes.items():
        need = -(-80 * size // 100)
        alike = need / (width + size - need)
        assert width >= size + step - 1 and (1 - alike ** 2) ** bands <= 1e-4


def test_notices_of_few_words(spark):
    long = "All rights reserved. No part of this publication may be copied"
    rows = [(1, "© 2020 Lake Press. ALL RIGHTS RESERVED.\nA story"), (2, "all rights reserved"), (3, "All rights are reserved"),
            (4, f"Words before. {long}"), (5, f"Words before. {long.replace('copied', 'reproduced')}"), (6, "rights reserved")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    found = sorted((r.doc_id, r.license, texts[r.doc_id].encode()[r.start:r.stop].decode())
                   for r in license_scan.scan_licenses(frame).collect())
    assert found == [(1, "Proprietary", "ALL RIGHTS RESERVED"), (2, "Proprietary", "all rights reserved"),
                     (4, "Proprietary", long.removesuffix(" copied")),
                     (5, "Proprietary", long.replace("copied", "reproduced"))]


def test_edited_notice_opens_a_text():
    """Made-up texts in one batch, each opening with a notice of which four of 20 shingles are changed."""
    rng = random.Random(6)
    notice = [f"clause{i}" for i in range(24)]
    index = license_scan.NoticeIndex({"Made-up": [" ".join(notice)]})
    texts = [" ".join([*notice[:20], *(f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(4, 40)))]) for _ in range(3000)]
    missed = [number for number, found in enumerate(index.matches(texts)) if [row[:3] for row in found] != [(0, 0, 20)]]
    assert missed == []


def test_copyright_line_belongs_to_its_license(spark):
    """Made-up copyright lines before a licence, and one far from it."""
    header = "Copyright (c) 2020, Lake Press and its many contributors. All rights reserved.\n\n"
    two, three = (license_scan.NOTICES[f"BSD-{n}-Clause"][0] for n in (2, 3))
    rows = [(1, header + two[:170]), (2, header + two), (3, header + three), (4, header + "word " * 60 + two),
            (5, license_scan.NOTICES["GPL-2.0"][2]), (6, license_scan.NOTICES["GPL-3.0"][2]),
            (7, "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.license) for r in found if r.doc_id != 4) == [
        (1, len(header), "BSD"), (2, len(header), "BSD-2-Clause"), (3, len(header), "BSD-3-Clause"),
        (5, 0, "GPL-2.0"), (6, 0, "GPL-3.0"), (7, 0, "LGPL-3.0")]
    assert sorted(r.license for r in found if r.doc_id == 4) == ["BSD-2-Clause", "Proprietary"]


def _words(text):
    return re.sub(r"[^\w]|_", " ", text, flags=re.ASCII).lower().split()


def _shingles(words):
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def test_equals_containment_over_every_window():
    """Made-up texts with notices of which a random share of the words is changed."""
    rng = random.Random(8)
    notices = {name: [t for t in texts if len(_words(t)) >= 5] for name, texts in license_scan.NOTICES.items()}
    index = license_scan.NoticeIndex(notices)
    templates = [set(_shingles(_words(text))) for texts in notices.values() for text in texts]
    texts, want = [], []
    for i in range(600):
        words = _words(rng.choice(rng.choice(list(notices.values()))))
        for at in rng.sample(range(len(words)), min(len(words), rng.randrange(1 + len(words) // 15 + 1))):
            words[at] = f"other{rng.randrange(1000)}"
        texts.append(" ".join([*rng.choices(WORDS, k=rng.randrange(60)), *words, *rng.choices(WORDS, k=rng.randrange(60))]))
        runs = _shingles(_words(texts[-1]))
        want.append(any(5 * len(template.intersection(runs[at:at + index.sizes[len(template)][0]])) >= 4 * len(template)
                        for template in templates for at in range(len(runs))))
    assert 100 < sum(want) < 600
    assert [bool(found) for found in index.matches(texts)] == want
