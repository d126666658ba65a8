"""The corpus jobs over a folder of tables, and all stages from documents to training
mix, against plain versions. All texts and credentials are made up for the tests."""

import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cardwatch.llm import queries

ENGLISH = "the cat and the dog went to the house with three of their friends on that morning".split()
GERMAN = "der hund und die katze gingen an jenem morgen mit ihren freunden zum haus zurück".split()
# The last two columns clash with names that the jobs add.
DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, score double, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
QUESTION = "which of the seven rivers named in the old song flows past the castle of the north"
KEY = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Two languages over three sources, copies, near copies and odd rows. Documents held
    out of the language and word models carry labels and words of their own."""
    rnd = random.Random(21)
    texts = [" ".join(rnd.choices(ENGLISH if i % 3 else GERMAN, k=rnd.randint(25, 60))).capitalize() + "."
             for i in range(150)]
    texts[10] += f" {QUESTION.upper()}?"
    texts[11] += "\nAll rights reserved. CC-BY\nall Rights reserved"
    texts[12] += f' password="{KEY}" and AKIA{"Q7" * 8}'
    texts[13] += f" {texts[13]}\n# $ %\n# $ %\n\n"
    texts[14] = texts[16]
    texts += ["", " \n\t", "%% 12 !!", "x", "Word " * 3000, "日本語 🙂 é", None]
    rows = [(i, f"s{i % 3}", "zz" if crc32(str(i).encode()) % 3 == 1 else "en" if i % 3 else "de", len(t or ""), t, 0.5, "x")
            for i, t in enumerate(texts)]
    rows += [rows[1], rows[1], (None, None, None, None, texts[2], None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", QUESTION), ("q2", "12"), ("q3", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    pages = [(i, f"u{i}", f"<body><nav>Menu</nav><article><p>{t}</article>" if t else t) for i, t in enumerate(texts[:20] + [None, ""])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def documents(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet").collect()


def check(found, documents, expected):
    """Compares the columns that ``expected`` gives for a document, rows as a multiset."""
    want = [{"doc_id": r["doc_id"], **expected(r)} for r in documents]
    names = list(want[0])
    assert Counter(tuple(r[n] for n in names) for r in found) == Counter(tuple(r[n] for n in names) for r in want)


def test_document_languages(spark, root, documents):
    found = queries.document_languages(spark, root).collect()
    check(found, documents, lambda r: {"held_out": r["doc_id"] is not None and crc32(str(r["doc_id"]).encode()) % 3 == 1})
    # The label zz only stands in held-out documents, so it is never learned.
    assert {r["lang_pred"] for r in found} == {"de", "en", "und"} and all(0 <= r["score"] <= 1 for r in found)
    prose = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 150]
    assert np.mean([r["lang_pred"] == ("en" if r["doc_id"] % 3 else "de") for r in prose]) > 0.98


def test_source_mix(spark, root, documents):
    found = queries.source_mix(spark, root).collect()
    sizes = Counter()
    for r in documents:
        sizes[r["source"]] += len(WORD.findall(r["text"] or ""))
    check(found, documents, lambda r: {"size": len(WORD.findall(r["text"] or "")), "source_size": sizes[r["source"]]})
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [5, 2, 1, 5], strict=True))
    targets, left, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while full := {s for s in free if left * weights[s] / sum(weights[f] for f in free) > 2 * sizes[s]}:
        targets |= {s: 2 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    targets |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    source_of, taken = {r["doc_id"]: r["source"] for r in documents}, Counter()
    for r in found:
        assert r["target"] == pytest.approx(targets[source_of[r["doc_id"]]]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[source_of[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - target) <= max(10, 0.02 * target) for s, target in targets.items())
    assert Counter(map(tuple, found)) == Counter(map(tuple, queries.source_mix(spark, root).collect()))


def test_benchmark_overlap(spark, root, documents):
    items = {"q1": QUESTION.split(), "q2": ["12"]}

    def expected(r):
        words, hit, names = PLAIN_WORD.findall(lower(r["text"])), set(), set()
        for name, own in items.items():
            size = min(10, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)}
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.add(name)
        return {"n_words": len(words), "n_hit": len(hit), "n_items": len(names), "contaminated": bool(hit),
                "items_sha256": sha256(",".join(sorted(names)).encode()).hexdigest()}

    found = queries.benchmark_overlap(spark, root).collect()
    check(found, documents, expected)
    assert {r["doc_id"] for r in found if r["contaminated"]} == {10, 152}


def test_language_model_scores(spark, root, documents):
    def held(r):
        return r["doc_id"] is not None and crc32(str(r["doc_id"]).encode()) % 10 == 0
    counts = Counter(w for r in documents if not held(r) for w in [*WORD.findall(lower(r["text"])), None])
    total = sum(counts.values())

    def expected(r):
        tokens = [*WORD.findall(lower(r["text"])), None]
        return {"held_out": held(r), "n_tokens": len(tokens), "n_known": sum(t in counts for t in tokens), "train_tokens": total}

    found = queries.language_model_scores(spark, root).collect()
    check(found, documents, expected)
    texts = {r["doc_id"]: r["text"] for r in documents if r["doc_id"] is not None}
    for r in found:
        if r["doc_id"] is not None:
            tokens = [*WORD.findall(lower(texts[r["doc_id"]])), None]
            assert r["base_score"] == pytest.approx(
                sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens))
            assert np.isfinite(r["score"]) and r["score"] < 0


def test_page_texts(spark, root, documents):
    found = {r["page_id"]: r for r in queries.page_texts(spark, root).collect()}
    texts = {r["doc_id"]: r["text"] for r in documents}
    assert len(found) == 22 and found[20]["text"] == found[21]["text"] == ""
    assert all(found[i]["text"] == " ".join(texts[i].split()) and found[i]["url"] == f"u{i}" for i in range(20))
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def fingerprint(text):
    words = WORD.findall(lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark, root, documents):
    prints = {fingerprint(r["text"]) for r in documents}
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    ids = {}
    for r in documents:
        ids.setdefault(fingerprint(r["text"]), []).append(r["doc_id"])
    smallest = {p: min(i for q in group[p] for i in ids[q] if i is not None) for p in prints}
    check(queries.simhash_components(spark, root).collect(), documents, lambda r: {
        "fingerprint": f"{fingerprint(r['text']):016x}", "component_id": smallest[fingerprint(r["text"])]})


def test_document_secrets(spark, root, documents):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def expected(r):
        text, spans = r["text"] or "", []
        spans += [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        kinds = ["assign", "access", "hex"]
        digest = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(spans))
        return {**{f"n_{name}": sum(s[1] == k for s in spans) for k, name in enumerate(kinds)},
                "base_sha256": sha256(digest.encode()).hexdigest()}

    found = queries.document_secrets(spark, root).collect()
    check(found, documents, expected)
    assert [r["n_assign"] + r["n_access"] + r["n_hex"] for r in found if r["doc_id"] == 12] == [3]


def test_document_licenses(spark, root, documents):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

    def expected(r):
        words = PLAIN_WORD.findall(lower(r["text"]))
        at = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        return {"n_words": len(words), "n_base": len(at), "first_word": min((i for i, _ in at), default=None),
                "last_word": max((i for i, _ in at), default=None), "base_labels": ",".join(sorted({x for _, x in at}))}

    found = queries.document_licenses(spark, root).collect()
    check(found, documents, expected)
    assert all(set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
               for r in found if r["base_labels"])


def test_document_rules(spark, root, documents):
    def expected(r):
        text = r["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = len({j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)})
        return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
                "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated,
                "base_failed": len(words) < 20 or 100 * repeated > 30 * len(words)}

    found = queries.document_rules(spark, root).collect()
    check(found, documents, expected)
    assert not any(r["kept"] and r["base_failed"] for r in found) and any(r["kept"] for r in found)


def test_document_quality(spark, root, documents):
    found = queries.document_quality(spark, root).collect()
    check(found, documents, lambda r: {})
    assert all(0 <= r["score"] <= 1 for r in found)


def test_from_documents_to_training_mix(spark, root, documents):
    """Each stage's decisions, on what the stage before it let through."""
    docs, texts = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns
        docs = after.checkpoint()
        texts[name] = [r["text"] for r in docs.collect()]
    told, single, clean, redacted = texts.values()
    assert not {None, "", " \n\t", "%% 12 !!"} & set(told)
    assert len(told) == len(documents) - 4
    prints = list(map(fingerprint, single))
    assert len(prints) == len(set(prints)) and set(prints) <= set(map(fingerprint, told))
    assert len(single) == len(clean) + 1 and not any(QUESTION.upper() in t for t in clean)
    assert not any(KEY in t or "AKIA" in t for t in redacted) and len(redacted) == len(clean)
    assert sum(a != b for a, b in zip(sorted(clean), sorted(redacted), strict=True)) <= 2
    mix = [r["text"] for r in corpus_pipeline.run(spark, root).collect()]
    assert mix and set(mix) <= set(redacted) and max(Counter(mix).values()) <= 2


def test_jobs_on_empty_tables(spark, root, tmp_path):
    for name in ("documents", "benchmark", "pages"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (queries.document_languages, queries.source_mix, queries.benchmark_overlap, queries.language_model_scores,
                queries.page_texts, queries.simhash_components, queries.document_secrets, queries.document_licenses,
                queries.document_quality, queries.document_rules, queries.document_manifest, queries.repeated_passages,
                corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
