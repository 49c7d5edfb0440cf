"""Corpus operators against plain Python versions of what they compute.  All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from pagefeed.llm import conversation_repair, exact_duplicates, queries, similarity_join, token_alignment, toxicity

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ré", "tu") for b in ("n", "s", "den", "ß", "x.")]


def text(seed, size):
    return " ".join(random.Random(seed).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, odd texts, a repeated row and one without an id."""
    found = [(at, text(at, 40 + at)) for at in range(20)]
    for at in range(20, 80):
        words = text(at % 7, 40 + at % 7).split()
        for place in random.Random(at).sample(range(len(words)), at % 4):
            words[place] = f"new{at}"
        found.append((at, " ".join(words)))
    odd = [None, "", " \t\n", "one", "ONE", "one two", "a  b\n c", "▁ <|endoftext|> <s>", text(99, 9000)]
    found += [(100 + at, value) for at, value in enumerate(odd)]
    return [*found, found[3], (None, found[4][1])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, set string, token int")


def shingles(value):
    found = re.findall(r"[^\x20\x09-\x0D]+", (value or "").lower())
    return {tuple(found[at:at + 5]) for at in range(max(1, len(found) - 4))} if found else set()


def test_similar_documents(docs, rows):
    sets = {key: shingles(value) for key, value in rows if key is not None}
    group = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for one in sets:
            for other in sets:
                shared, either = len(sets[one] & sets[other]), len(sets[one] | sets[other])
                if either and 100 * shared >= 80 * either and group[other] > group[one]:
                    group[other], changed = group[one], True
    found = similarity_join.similar_documents(docs).collect()
    assert len(found) == len(rows)
    assert {tuple(row) for row in found if row.doc_id is not None} == {(key, len(sets[key]), group[key]) for key in sets}
    assert len(set(group.values())) < len(group) - 10
    assert similarity_join.similar_documents(docs.limit(0)).count() == 0


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", value or "")].append((-len(value or ""), key is None, key))
    expected = Counter((key, min(held)[2], len(held)) for held in groups.values() for *_, key in held)
    found = exact_duplicates.exact_duplicates(docs).select("doc_id", "keep_id", "group_size").collect()
    assert Counter(map(tuple, found)) == expected


def test_aligned_tokens(spark, rows, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    with open(os.path.join(folder, "byte_bpe_50k.json"), "rb") as file:
        pieces = token_alignment.ByteLevel(file.read()).pieces
    expected, held_by = [], Counter()
    for key, value in rows:
        spans = [[], []]
        if value and "▁" not in value:
            for side, ids, size in ((0, one.encode(" " + value, add_special_tokens=False).ids, lambda at: len(pieces[at])),
                                    (1, other.encode(value), lambda at: 1 if other.is_byte(at) else len(other.id_to_piece(at).replace("▁", " ").encode()))):
                end = 0
                for at in ids:
                    spans[side].append((end, end + size(at), at))
                    end += size(at)
        links = [(a[2], b[2]) for a in spans[0] for b in spans[1] if max(a[0], b[0]) < min(a[1], b[1])] if len(value or "") < 5000 else None
        cuts = sorted({x[1] for x in spans[0]} & {x[1] for x in spans[1]})
        groups = [[",".join(str(x[2]) for x in side if begin <= x[0] < end) for side in spans]
                  for begin, end in zip([0, *cuts], cuts)] if links is not None else []
        digest = hashlib.sha256(";".join(map("|".join, groups)).encode()).hexdigest() if groups else ""
        expected.append((key, len(spans[0]), len(spans[1]), len(cuts), links, digest))
    found = queries.aligned_tokens(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, row.n_a, row.n_b, row.n_groups) for row in found) == Counter(row[:4] for row in expected)
    short = {row[0]: row for row in expected if row[4] is not None}
    for row in found:
        if row.doc_id in short:
            assert (row.n_links, row.groups_sha256) == (len(short[row.doc_id][4]), short[row.doc_id][5])


def test_links_count_the_rows_that_hold_them(spark):
    links = [(1, [(1 << 32 | 7, 2), (1 << 32 | 8, 1)]), (2, [(1 << 32 | 7, 1)]), (3, [(2 << 32 | 7, 3)]), (4, [])]
    aligned = spark.createDataFrame(links, "row long, links array<struct<link:long,times:int>>")
    assert sorted(map(tuple, token_alignment.score_links(aligned).collect())) == [(1, 2, 5), (2, 1, 2), (3, 3, 3)]


def cheapest(turns):
    """Cost and audit by trying every edit from every role that the conversation can have reached."""
    def with_inserts(ways):
        for _ in range(3):
            for last, (cost, audit) in list(ways.items()):
                role = conversation_repair.FOLLOWING[last][-1]
                ways[role] = min(ways.get(role, (1 << 30, "")), (cost + 5, audit + "I"))
        return ways

    ways = with_inserts({"-": (0, "")})
    for turn in turns:
        reached = {}
        for last, (cost, audit) in ways.items():
            steps = [(last, 2, "D")]
            for role in conversation_repair.FOLLOWING[last] if turn != "d" else "":
                if role == turn.lower() or role != "s":
                    kept = role == turn.lower()
                    steps.append((role, 5 * turn.isupper() + (not kept), "K" if kept else "R"))
            for role, more, edit in steps:
                reached[role] = min(reached.get(role, (1 << 30, "")), (cost + more, audit + edit))
        ways = with_inserts(reached)
    return min(ways[last] for last in "-a" if last in ways)


def test_conversations_are_repaired_at_the_least_cost():
    pick = random.Random(5)
    for _ in range(500):
        turns = "".join(pick.choices("uauauasxSUAXd", k=pick.randint(0, 12)))
        size = pick.randint(1, 5)
        pieces = [turns[at:at + size] for at in range(0, len(turns), size)]
        assert conversation_repair.align_conversation(pieces) == cheapest(turns)


def test_repaired_conversations(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "user", "So?"), (2, 0, None, None),
             (3, None, "user", "cut off"), (3, 1, "assistant", "Yes."), (None, 0, "user", "Hi!"), (None, 1, "bot", "Hi.")]
    df = spark.createDataFrame([(*turn, "x") for turn in turns], "conv_id long, turn long, role string, text string, place string")
    audits, repaired = conversation_repair.repair(df)
    assert {tuple(row) for row in audits.collect()} == {
        (1, 2, 0, 1, 0, 2, 3, "KKDR"), (2, 0, 1, 0, 0, 0, 2, "D"), (3, 0, 0, 0, 1, 0, 4, "DD"), (None, 0, 0, 0, 0, 1, 1, "KR")}
    assert [tuple(row) for row in repaired.where("conv_id = 1").orderBy("place").collect()] == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello."), (1, 3, "assistant", "So?")]
    assert {row.conv_id for row in repaired.collect()} == {1, None}
    report = conversation_repair.repair_report(df, df.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long")))
    found = {row.conv_id: row for row in report.collect()}
    assert found[9].audit == found[9].cost * "x" and found[9].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[None].repaired_sha256 == hashlib.sha256("user:Hi!\nassistant:Hi.".encode()).hexdigest() and len(found) == 5
    assert conversation_repair.repair(df.limit(0))[0].count() == 0


def test_any_share_of_the_labels_can_be_learned_from(spark):
    places = spark.range(20_000_000).select(toxicity.place_in_sample("id").alias("place"))
    few, half = places.agg(F.count_if(F.col("place") < 5e-7), F.count_if(F.col("place") < 0.5)).first()
    assert 1 <= few <= 30 and abs(half - 10_000_000) < 20_000


def test_long_texts_are_learned_from_within_a_bound(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "TRAINING_BYTES", 20_000)
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: seen.append([len(x.as_py()) for x in texts]))
    docs = spark.createDataFrame([(at, "word " * 200) for at in range(100)], "doc_id long, text string")
    toxicity.train(docs, docs.select("doc_id", F.lit(1).alias("toxic")))
    assert set(seen[0]) == {1000} and 5 <= len(seen[0]) <= 40


def test_changed_copies_are_first_compared_with_their_original(spark):
    """The original has no shingles of its own, so more of it is as common as the shingles that all copies share."""
    original = 7
    entries = [(key, key, 100, token, (100 if key == original else 90 - key) - token) for key in range(1, 13) for token in range(3)]
    found = similarity_join._pairs_with_one(
        spark.createDataFrame(entries, "set long, group long, n int, token long, rest int"), 0)
    assert {tuple(row) for row in found.collect()} == {(key, original) for key in range(1, 13) if key != original}
