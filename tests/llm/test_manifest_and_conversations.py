"""The manifest, the prefix trie and chat formatting against plain versions, on rows made up for the tests."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from fieldtab.llm import chats, manifest, prefixes

ODD_TEXTS = [None, "", " ", "\n", "é😀 z", "</s>", "<\\|end|>", "[[INST]", "<<|turn|>", "word " * 20000]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """Root and the steps of each leaf."""
    steps, below, nodes = [[] for _ in leaves], [[k] for k in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    steps[leaf].append(("".join(nodes[k] for k in run if k < own), "".join(nodes[k] for k in run if k > own)))
        below = [sum((below[k] for k in run), []) for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], steps


def test_manifest_equals_a_plain_tree_and_tells_changed_rows(spark):
    sizes = {None: 1, "": 3, "a": 30, "é": 9, "z": 1}
    rows = [(k % 7, lang, ODD_TEXTS[k % len(ODD_TEXTS)], "extra") for lang, n in sizes.items() for k in range(n)]
    rows.append((None, "a", "no id", "extra"))
    docs = spark.createDataFrame(rows, "id long, lang string, text string, steps string")
    leaves = docs.withColumn("digest", manifest.row_digest([F.col("id"), F.col("text")]))
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for fanout in (2, 3, 8):
        groups = {}
        for id_, lang, text, _ in rows:
            groups.setdefault(lang, []).append((id_ is not None, id_ or 0, digest(value(id_), value(text))))
        names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
        trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in names}
        root, above = plain_tree([trees[g][0] for g in names], fanout)
        expected = [(g, leaf[2], trees[g][0], root, steps + above[k]) for k, g in enumerate(names)
                    for leaf, steps in zip(sorted(groups[g]), trees[g][1])]
        proofs = manifest.inclusion_proofs(leaves, "lang", "id", "digest", ["lang"], fanout)
        found = [(r.lang, r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in proofs.collect()]
        assert sorted(found, key=repr) == sorted(expected, key=repr)
        changed = proofs.select(manifest.folded(F.col("leaf"), F.col("steps")).alias("same"),
                                manifest.folded(manifest.digest(F.col("leaf")), F.col("steps")).alias("other"), "root")
        assert changed.where("same != root OR other = root").isEmpty()
    assert manifest.inclusion_proofs(leaves.limit(0), "lang", "id", "digest", ["lang"]).isEmpty()


def plain_trie(conversations):
    members = {}
    for conv, turns in conversations.items():
        for k in range(len(turns) + 1):
            members.setdefault(tuple(turns[:k]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(1 for m in members if m and m[:-1] == node), len(childless),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), digest(",".join(map(str, ends)))))
    return rows


def test_trie_equals_a_plain_one(spark):
    rng = random.Random(5)
    conversations = {c: [(rng.choice("ua"), rng.choice(["x", "x y", ""])) for _ in range(rng.randint(1, 11))] for c in range(60)}
    conversations |= {c: conversations[3] for c in range(100, 130)} | {7: conversations[3][:1], 2000: [("u", "long one")] * 150}
    rows = [(c, k or None, role, text or None, 1.5) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "u", "no id", 0.0)], "conv_id long, turn long, role string, text string, depth double")
    digests = prefixes.turn_digests(table)
    assert sorted(map(tuple, prefixes.prefix_trie(digests).collect()), key=repr) == sorted(plain_trie(conversations), key=repr)

    turnless = spark.createDataFrame([(-5, None), (9, None), (9, None)], "conv_id long, turn long").select(
        "*", F.lit(None).cast("binary").alias("digest"), F.lit(None).cast("long").alias("words"))
    expected = plain_trie(conversations | {-5: [], 9: conversations[9]})
    assert sorted(map(tuple, prefixes.prefix_trie(digests.unionByName(turnless)).collect()), key=repr) == sorted(expected, key=repr)
    assert prefixes.prefix_trie(turnless.where("conv_id < 0")).collect()[0][:7] == (-5, 0, None, 1, 0, 1, 0)
    assert prefixes.prefix_trie(digests.limit(0)).isEmpty()


def test_formatted_chats_read_back_as_they_were(spark):
    rng = random.Random(6)
    texts = [*ODD_TEXTS, *("".join(rng.choices(["<", "[", "\\", "|", "s>", "/s>", "INST]", "/INST]", "a"], k=12)) for _ in range(300))]
    rows = [(k // 7, None if k % 7 == 0 else k % 7, rng.choice(["user", "assistant", "<|end|>", None]), text, "extra") for k, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[-1], (None, 1, "user", "no id", "extra")], "conv_id long, turn long, role string, text string, formatted string")
    found = chats.format_chats(table.withColumn("parts", chats.text_parts(F.col("text")))).collect()
    assert len(found) == len({r[0] for r in rows})
    for chat in found:
        turns = sorted(([r[1] or 0, r[2] or "", r[3] or ""] for r in [*rows, rows[-1]] if r[0] == chat.conv_id), key=lambda t: t[0])
        assert [list(t) for t in chats.read_turns(chat.formatted)] == [t[1:] for t in turns]
        assert chats.learned_text(chat.formatted, chat.loss) == "".join(text for _, role, text in turns if role == "assistant")
        assert "</s>" not in chat.formatted and "[INST]" not in chat.formatted and chat.attachments == []


def test_attachments_become_placeholders_in_order(spark):
    part = lambda kind, text=None, reference=None, width=None, height=None, seconds=None, pages=None: (
        kind, text, reference, width, height, seconds, pages)
    rows = [(1, 0, "user", [part("image", None, "a.png", 56, 57), part("text", "what <"), part("hologram"), part("text", "|end|> is"),
                            part("audio", None, "b.wav", seconds=1.5), part("image")]),
            (1, 1, "assistant", [part("text", "this"), part("document", None, "c.pdf", pages=2), part("text", "that")]),
            (2, 0, "user", None)]
    table = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chats.PART}>")
    chat, empty = chats.format_chats(table).orderBy("conv_id").collect()
    assert chats.read_turns(chat.formatted) == [("user", "<|image|>what <|end|> is<|audio|><|image|>"), ("assistant", "this<|document|>that")]
    assert chats.learned_text(chat.formatted, chat.loss) == "thisthat"
    assert [(a.kind, a.reference, a.tokens) for a in chat.attachments] == [
        ("image", "a.png", 6), ("audio", "b.wav", 38), ("image", None, 1), ("document", "c.pdf", 2048)]
    assert all(chat.formatted.startswith(chats.placeholder(a.kind), a.start) for a in chat.attachments)
    assert chats.read_turns(empty.formatted) == [("user", "")]
