"""Text operators against plain versions of what they promise, on rows made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fieldtab.llm import bpe, decontamination, licences, personal_data, repeats, simhash
from fieldtab.llm.cells import deal_cells

ODD_TEXTS = [None, "", " ", "\n\t", "x", "é😀 \x85 z", "word " * 5000, "1" * 20000, "a." * 9000 + "@b" + ".c" * 3000]


def frame(spark, texts):
    """Documents with a clashing extra column, a repeated row and a null id."""
    rows = [(k, t, "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "kept")], "doc_id long, text string, score string")


def test_encoding_equals_the_tokenizers_library_and_decodes_to_the_text(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    rng = random.Random(4)
    texts = [*ODD_TEXTS, "a<|endoftext|> b", "don't  DON'T 12³ x", *("".join(rng.choices("abc deé'1 \n!漢", k=300)) for _ in range(60))]
    codec = bpe.codec_of(bpe.read_vocabulary())
    for row in bpe.encode_texts(frame(spark, texts)).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert codec.decode(ids) == (row.text or "")
        assert row.score == "kept"


def test_frequent_words_stay_remembered_among_many_rare_ones(monkeypatch):
    merged = []

    class Watched(bpe.BytePairCodec):
        def merge(self, fragment):
            merged.append(fragment)
            return super().merge(fragment)

    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    codec = Watched(bpe.read_vocabulary())
    for k in range(300):
        text = f" everywhere w{k:x}"
        assert codec.decode(codec.encode(text)) == text
    assert merged.count(b" everywhere") == 1


def test_digests_are_those_of_the_ids_and_the_text(spark):
    codec = bpe.codec_of(bpe.read_vocabulary())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = frame(spark, ODD_TEXTS)
    expected = [(r.doc_id, len(ids := codec.encode(r.text or "")), sha(",".join(map(str, ids))), sha(r.text or "")) for r in rows.collect()]
    assert sorted(map(tuple, bpe.token_digests(rows).collect()), key=repr) == sorted(expected, key=repr)
    assert bpe.token_digests(rows.limit(0)).count() == 0


def brute_passages(items, text, window):
    words, hit, names = decontamination.words_of(text), set(), set()
    for name, item in items:
        own = decontamination.words_of(item)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    hit.update(range(at, at + size))
                    names.add(name)
    return len(hit), names


def test_passages_equal_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        window = rng.choice([2, 3, 4])
        items = [(str(k), " ".join(rng.choices("abc", k=rng.randint(0, 8)))) for k in range(rng.randint(0, 5))]
        text = " ".join(rng.choices("abcd", k=rng.randint(0, 30)))
        spans, names = decontamination.PassageAutomaton(items, window).matches(decontamination.words_of(text))
        assert (sum(b - a for a, b in spans), names) == brute_passages(items, text, window)


def test_contaminated_documents_go_and_passages_are_cut(spark, monkeypatch):
    item = " ".join(f"w{k}" for k in range(15))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short one"), (None, "zz yy")], "item_id long, text string")
    texts = [*ODD_TEXTS, f"before {item.upper()}, after", "clean " * 400 + "short one"]
    docs = frame(spark, texts)
    for block_bytes in (decontamination.BLOCK_BYTES, 20):  # one pass, and one for every few items
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
        kept = {r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()}
        assert kept == {*range(len(texts)), None} - {len(ODD_TEXTS)}
        cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, benchmark).collect()}
        assert cut[len(ODD_TEXTS)] == "before , after"
        assert cut[0] is None and cut[6] == ODD_TEXTS[6]
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def plain_spans(text):
    """The patterns of the four rules, applied one after the other."""
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    for kind, (pattern, valid) in enumerate(rules):
        out += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if valid(m)]
    return sorted(out)


def test_personal_data_rules_equal_plain_patterns(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS[:-2], "1.2.3.4.5.6.7.8 a@b.c@d.e.f_x@y.z 4111 1111-11111111 +1 (202) 555-0100", "7" * 3000,
             *("".join(rng.choices("a@.-1234567890+() _é😀b", k=rng.randint(0, 60))) for _ in range(1500))]
    judge = personal_data.ProposalJudge([], [])
    for row in personal_data.with_spans(frame(spark, texts), judge).collect():
        assert [(s.start, s.kind, s.end) for s in row.rule_spans] == plain_spans(row.text)
        assert row.all_spans == row.rule_spans


def test_trees_find_secrets_without_their_names_and_redaction_keeps_the_rest(spark):
    # Made-up credentials and long clean numbers.
    rng = random.Random(5)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    texts = [f"so password={secret()} it is" for _ in range(150)] + [f"part {rng.randrange(10 ** 19, 10 ** 20)} here" for _ in range(150)]
    docs = frame(spark, texts)
    judge = personal_data.fit_judge(docs)
    hidden = secret()
    new = frame(spark, [f"é {hidden} mail a.b@c.de, end", "part 12345678901234567890 here", None])
    assert [r.text for r in personal_data.redact(new, judge).orderBy("doc_id").collect()][1:] == [
        "é [secret] mail [email], end", "part 12345678901234567890 here", None, None]
    assert personal_data.fit_judge(docs.limit(0)).trees == []


def rare_proposals(spark):
    """Documents of which one in a hundred, those of the greatest hashes, has a made-up credential or part number."""
    ids = spark.range(22_000).select(F.col("id").alias("doc_id"), F.row_number().over(Window.orderBy(F.desc(F.xxhash64("id")))).alias("place"))
    text = (F.when(F.col("place") > 220, "nothing here")
            .when(F.col("place") % 2 == 0, F.concat(F.lit("so password="), F.md5(F.col("doc_id").cast("string"))))
            .otherwise(F.concat(F.lit("part 1234567890123"), F.col("doc_id") + 100_000)))
    return ids.select("doc_id", text.alias("text"))


def test_judge_learns_from_every_document(spark):
    assert personal_data.fit_judge(rare_proposals(spark)).trees


def test_corpus_is_redacted_by_what_all_documents_teach(spark):
    redacted = corpus_pipeline.redact_personal_data(spark, rare_proposals(spark), "")
    assert redacted.where("text = 'so password=[secret]'").count() == 110


def test_one_secret_among_many_proposals_is_learnt(spark):
    # Made-up: one credential, longer than the 200,000 part numbers around it.
    text = F.when(F.col("id") == 77_777, F.concat(F.lit("password="), F.repeat(F.lit("7"), F.lit(40)))).otherwise("part " + "7" * 30)
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = personal_data.with_spans(docs, personal_data.fit_judge(docs)).where(F.size("all_spans") > 0)
    assert [r.doc_id for r in found.collect()] == [77_777]


def test_harmless_tokens_of_any_document_raise_the_threshold(spark):
    # Made-up credentials, and checksums that look like them, in all documents but every fourth by hash.
    token = F.md5(F.col("id").cast("string"))
    text = (F.when(F.xxhash64("id") % 4 == 0, "part " + "7" * 30)
            .when(F.col("id") % 3 == 0, F.concat(F.lit("checksum "), token)).otherwise(F.concat(F.lit("password="), token)))
    docs = spark.range(1200).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = personal_data.with_spans(docs, personal_data.fit_judge(docs)).where(F.size("all_spans") > 0)
    assert found.where("text LIKE 'checksum%'").count() <= 1


def test_full_cells_are_joined_without_another_shuffle(spark):
    rows = spark.range(200_000).select("id", F.when(F.col("id") < 10_000, 0).otherwise(F.col("id")).alias("cell"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        dealt = deal_cells(rows, "cell", "id")
        plan = dealt._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert dealt.where("cell = 0").select("part").distinct().count() > 1
    assert dealt.select("id").distinct().count() == 200_000


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(6)
    base = [" ".join(rng.choices([f"w{k}" for k in range(500)], k=120)) for _ in range(40)]
    edited = [" ".join("new" if rng.random() < 0.01 else w for w in rng.choice(base).split()) for _ in range(200)]
    docs = frame(spark, [*ODD_TEXTS, *base, *edited])
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows if r.doc_id is not None}
    assert prints[0] == prints[1] == 0
    reach = {d: d for d in prints}
    while True:
        closer = {d: min(reach[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= simhash.DISTANCE) for d in prints}
        if closer == reach:
            break
        reach = closer
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == reach
    kept = [r.doc_id for r in simhash.one_per_group(docs).collect()]
    assert sorted(d for d in kept if d is not None) == sorted(set(reach.values())) and kept.count(None) == 1


def test_licences(spark):
    docs = frame(spark, [*ODD_TEXTS, "Text.\nReleased under the MIT  licence, MIT License.\nALL RIGHTS RESERVED", "all rights"])
    found = {r.doc_id: [(n.line, n.licence) for n in r.licences] for r in licences.with_licences(docs, least=0.6).collect()}
    assert found[len(ODD_TEXTS)] == [(1, "MIT"), (2, "all-rights-reserved")]
    assert found[0] == found[1] == found[6] == []
    templates = licences.usual_templates(0.8)
    for line in ["Licensed under CC BY 4.0", "Released under the MIT License now", "x", "This work is licensed"]:
        scores = [(licences.dice(licences.bigrams(line), t), name) for _, name, t in templates.templates]
        best = max(scores)
        assert templates.best(line) == ((best[1], best[0]) if best[0] >= 0.8 else None)


def test_suffix_arrays():
    import numpy as np
    rng = random.Random(3)
    for _ in range(200):
        raw = bytes(rng.choices(b"ab\0"[:rng.randint(1, 3)], k=rng.randint(1, 60)))
        data = np.frombuffer(raw, np.uint8)
        order = repeats.suffix_array(data)
        expected = sorted(range(len(raw)), key=lambda k: raw[k:])
        assert order.tolist() == expected
        assert repeats.common_prefixes(data, order).tolist() == [0, *(
            len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(expected, expected[1:]))]


@pytest.mark.parametrize("seed, batch_rows", [(1, 10_000), (2, 10_000), (3, 5)])
def test_repeats_equal_brute_force_in_one_shard_or_many(spark, seed, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        compare_with_brute_force(spark, seed)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def compare_with_brute_force(spark, seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(30, 200))) for _ in range(12)]
    texts = [None, "", "ab" * 400, *("".join(rng.choices(passages, k=rng.randint(1, 4))) for _ in range(60))]
    docs = frame(spark, texts)
    first = {}
    for doc_id, text in enumerate(texts):
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k:k + 50], doc_id)
    for row in repeats.without_repeats(docs).where("doc_id IS NOT NULL").collect():
        raw = (texts[row.doc_id] or "").encode()
        gone = {k + j for k in range(len(raw) - 49) if first[raw[k:k + 50]] < row.doc_id for j in range(50)}
        assert bytes(row.kept) == bytes(c for k, c in enumerate(raw) if k not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(raw), len(gone), sum(k - 1 not in gone for k in gone))
    assert repeats.without_repeats(docs.limit(0)).count() == 0


