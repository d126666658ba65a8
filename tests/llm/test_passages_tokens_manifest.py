"""Repeated passages, token alignment and the manifest against plain versions, on
small texts made up for the tests, odd rows included."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cardwatch.llm import alignment, manifest, queries, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, kept string"
ODD = [None, "", "  \n\t ", "x", "Word " * 300, "<|endoftext|> <s>", "a▁b", "Zażółć gęślą 日本語 🙂"]


def words(rnd, n):
    return [f"w{rnd.randrange(10 ** 6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Texts that share passages of 33 to 60 words, copies, near copies and odd rows. The
    last two columns clash with names that the operators add."""
    rnd = random.Random(4)
    shared = [words(rnd, n) for n in (33, 34, 35, 36, 60)]
    bodies = [words(rnd, rnd.randrange(5)) + shared[i % 5] + words(rnd, rnd.randrange(9)) for i in range(40)]
    bodies += [bodies[0] + bodies[1], bodies[2][3:], [*bodies[4][:30], "Other", *bodies[4][30:]], words(rnd, 2) * 40]
    texts = [" ".join(b) for b in bodies] + [" ".join(bodies[7])] * 3 + ODD
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 2}", i, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[3], None, "é", None, None, None)]
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_repeated_passages(docs):
    rows = docs.select("text").collect()
    split = [(r["text"] or "").split() for r in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))

    def expected(text):
        w = (text or "").split()
        hit = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        return len(w), len(hit), " ".join(x for i, x in enumerate(w) if i not in hit)

    got = repeats.remove_repeats(docs, ["doc_id", "text"]).collect()
    assert len(got) == len(rows) and any(0 < r["n_removed"] < r["n_words"] for r in got)
    assert all((r["n_words"], r["n_removed"], r["kept"]) == expected(r["text"]) for r in got)
    assert repeats.remove_repeats(docs.limit(0), ["doc_id"]).count() == 0


def plain_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha256("".join(levels[-1][i:i + 16]).encode()).hexdigest() for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_path(tree, place):
    path = []
    for level in tree[:-1]:
        first = place - place % 16
        path += ["".join(level[first:place]), "".join(level[place + 1:first + 16])]
        place //= 16
    return path


@pytest.mark.parametrize("big", [1, 16, 17, 4_097])
def test_manifest_proofs(spark, big):
    """Sources of one leaf up to more than a block; every third row claims a false leaf."""
    rows = [(s, i, sha256(f"{s} {i}".encode()).hexdigest()) for s, n in ((None, 3), ("b", big), ("é", 1)) for i in range(n)]
    table = spark.createDataFrame(rows, "source string, id long, leaf string").repartition(3)
    claimed = F.when(F.col("id") % 3 == 2, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    got = manifest.prove_rows(table.withColumn("claimed", claimed), ["source", "id"]).collect()
    trees = {s: plain_tree([leaf for t, _, leaf in rows if t == s]) for s in (None, "b", "é")}
    whole = plain_tree([t[-1][0] for t in trees.values()])
    assert len(got) == len(rows)
    for r in got:
        tree = trees[r["source"]]
        path = plain_path(tree, r["id"]) + plain_path(whole, list(trees).index(r["source"]))
        assert (r["leaf"], r["subroot"], r["root"]) == (tree[0][r["id"]], tree[-1][0], whole[-1][0])
        assert r["proof_sha256"] == sha256("".join(path).encode()).hexdigest()
        assert (r["folded_root"] == r["root"]) == (r["id"] % 3 != 2)


def test_manifest_of_documents(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_manifest(spark, str(tmp_path)).collect()
    assert len(got) == docs.count() and len({r["root"] for r in got}) == 1
    text = {r["doc_id"]: r for r in docs.collect()}
    for r in got:
        row = text[r["doc_id"]]
        fields = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
        plain = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
        assert r["leaf"] == sha256(plain.encode()).hexdigest()
        assert r["verified"] or any(c.isupper() for c in row["text"])
    assert not all(r["verified"] for r in got)
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert queries.document_manifest(spark, f"{tmp_path}/empty").count() == 0


def ranges(pieces):
    end, out = 0, []
    for piece in pieces:
        out.append((end, end := end + len(piece)))
    return out


def test_token_alignment(docs):
    folder = os.environ["TOKENIZER_DIR"]
    first = alignment.byte_tokenizer(f"{folder}/{alignment.BYTE_RANKS}")
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_MODEL}")
    second = alignment.piece_tokenizer(f"{folder}/{alignment.PIECE_MODEL}")
    links, count = {}, Counter()
    rows = docs.select("text").collect()
    for (text,) in rows:
        a, b = (t.encode(text) if text else [] for t in (first, second))
        # A text with the mark for spaces comes back changed, so it has no tokens.
        if not text or "▁" in text:
            links[text] = [], [], [], set(), set()
            continue
        assert model.decode(b) == text
        at, bt = ranges([first.pieces[i] for i in a]), ranges([second.pieces[i] for i in b])
        both = [(a[i], b[j]) for i, (s, e) in enumerate(at) for j, (u, v) in enumerate(bt) if s < v and u < e]
        ends = sorted({e for _, e in at} & {e for _, e in bt})
        links[text] = a, b, both, ends, [[i for i, (_, e) in zip(ids, spans) if lo < e <= hi]
                                         for lo, hi in zip([0, *ends], ends) for ids, spans in ((a, at), (b, bt))]
    for (text,) in rows:
        count.update(links[text][2])
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for limit in (10 ** 6, 0):  # counts sent to all tasks, or joined by a shuffle
        got = alignment.align_tokens(docs, ["doc_id", "text"], folder, broadcast_pairs=limit).collect()
        assert len(got) == len(rows)
        for r in got:
            a, b, both, ends, groups = links[r["text"]]
            assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a), len(b), len(ends), len(both))
            assert r["count_sum"] == sum(count[p] for p in both)
            assert r["n_best"] == sum(count[p] == most[p[1]] for p in both)
            parts = [",".join(map(str, ids)) for ids in groups]
            shown = ";".join(f"{x}|{y}" for x, y in zip(parts[::2], parts[1::2]))
            assert r["groups_sha256"] == (sha256(shown.encode()).hexdigest() if a else "")
            assert r["n_shared"] == sum(len(x) * len(y) for x, y in zip(list(groups)[::2], list(groups)[1::2]))


def test_entries_of_a_product_by_blocks():
    """Each row has its own entries once, whatever number of rows is multiplied together."""
    rnd = random.Random(4)
    left, right = ([sorted(rnd.sample(range(n), rnd.randrange(5))) for _ in range(m)] for n, m in ((12, 40), (9, 12)))
    rows = [alignment.Rows(alignment.starts_of(np.array(list(map(len, r)))), np.array(sum(r, []), np.int64)) for r in (left, right)]
    single = alignment.Rows(np.arange(41), np.array([(r or [0])[0] for r in left]))
    for block in (1, 7, 10 ** 6):
        assert alignment.row_sizes(single, rows[1], block).tolist() == [len(right[(r or [0])[0]]) for r in left]
        assert alignment.row_sizes(rows[0], alignment.Rows(np.arange(13), np.arange(12)), block).tolist() == list(map(len, left))


def test_byte_vocabulary_covers_all_text():
    folder = os.environ["TOKENIZER_DIR"]
    tokens = alignment.byte_tokenizer(f"{folder}/{alignment.BYTE_RANKS}")
    for text in filter(None, ODD):
        assert b"".join(tokens.pieces[i] for i in tokens.encode(text)) == b" " + text.encode()
