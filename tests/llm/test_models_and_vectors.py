"""Classifiers by held-out accuracy, vectors by brute force, archives by a round trip; rows are made up."""

import random

import numpy as np
import pandas as pd

from fieldtab.llm import archives, quality, toxicity, vectors


def made_texts(n, seed, marker):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(400)]
    rows = []
    for k in range(n):
        text = rng.choices(words, k=rng.randint(5, 120))
        if k % 3 == 0:
            text.insert(rng.randrange(len(text)), marker(rng))
        rows.append((" ".join(text), int(k % 3 == 0)))
    return rows


def check(module, rows, with_scores, threshold, spark):
    model = module.fit(rows[:600])
    scores = model.scores([t for t, _ in rows[600:]])
    assert np.mean((scores >= threshold) == np.array([y for _, y in rows[600:]])) > 0.93
    odd = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "x " * 30000, 5)], "doc_id long, text string, label int")
    assert all(0 <= r.score <= 1 and r.label == 5 for r in with_scores(odd, model).collect())
    assert module.fit([]).scores([None, "a"]).shape == (2,)


def test_toxicity_finds_new_forms_of_a_word(spark):
    rows = made_texts(900, 8, lambda rng: "vilezt" + "".join(rng.choices("xyz", k=3)))
    check(toxicity, rows, toxicity.with_toxicity, toxicity.TOXIC_FROM, spark)


def test_quality(spark):
    rows = [(t if y else t.upper().replace(" ", "!! "), y) for t, y in made_texts(900, 9, lambda rng: "fine")]
    check(quality, rows, quality.with_quality, quality.GOOD_FROM, spark)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    x = np.concatenate([centres[rng.integers(0, 20, 300)] + rng.normal(0, 0.2, (300, 24)), centres, centres])
    labels = [int(v) for v in rng.integers(0, 2, len(x))]
    rows = [(k, v.tolist(), y) for k, (v, y) in enumerate(zip(x, labels))]
    n = len(rows)
    odd = [(n, None, 1), (n + 1, [0.0] * 24, 1), (n + 2, [float("nan")] * 24, 1), (n + 3, [None] * 24, 1), (n + 4, rows[0][1], None)]
    found = {r.vec_id: r for r in vectors.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors.unit(pd.Series([r[1] for r in rows]))
    near = (unit @ unit.T >= vectors.LEAST_COSINE) & (np.array(labels)[:, None] == np.array(labels))
    expected = near.sum(axis=1) - 1
    got = np.array([found[k].n_links for k in range(n)])
    assert (got <= expected).all() and got.sum() >= 0.9 * expected.sum()
    assert all(found[k].n_links == 0 and found[k].kept for k, *_ in odd)
    assert len(found) == n + len(odd)


def arc(version, records):
    names = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type "
             "Result-code Checksum Location Offset Filename Archive-length"}[version]
    block = f"{version} 0 Made\n{names}\n".encode()
    out = b"filedesc://a.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(block) + block
    for number, url, payload in records:
        body = f"HTTP/1.1 200 OK\r\nN: {number}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
        middle = "" if version == 1 else "200 - - 0 a.arc "
        out += f"\n{url} 192.0.2.1 20200102030405 text/html {middle}{len(body)}\n".encode() + body
    return out


def test_archive_round_trip(spark):
    page = ("<p>é\r\n\r\nsecond part</p>" * 9).encode()
    files = [("a", arc(1, [(4, "http://a.example/x y", page), (5, "http://a.example/", b"")])),
             ("b", arc(2, [(2, "http://b.example/", page), (9, "http://b.example/", b"tiny"), (1, "http://c.example/", b"tiny")]))]
    source = spark.createDataFrame(files, "path string, content binary")
    rows = {r.page_id: r for r in archives.archive_summary(source, "N").collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        4: ("revisit", 2, len(page)), 5: ("response", None, 0), 2: ("response", None, len(page)),
        9: ("response", None, 4), 1: ("response", None, 4)}
    assert rows[4].payload_digest == rows[2].payload_digest
    read = {r.url: r for r in archives.convert_archives(source, "N").where("record_type = 'response'").collect()}
    assert read["http://b.example/"].payload in (page.decode(), "tiny")
    assert archives.archive_summary(source.limit(0), "N").count() == 0
