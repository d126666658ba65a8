"""The corpus operators against brute force on small texts made up for the
tests, odd rows included."""

import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cardwatch.llm import (class_model, decontaminate, languages, licenses, line_rules, mixing, near_duplicates, pages,
                           quality_model, secret_scan)
from cardwatch.llm.components import connected_components
from cardwatch.llm.texts import durable

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
ENGLISH = "the cat and the dog went to the house with three of their friends that morning".split()
GERMAN = "der hund und die katze gingen an jenem morgen mit ihren freunden zum haus zurück".split()
ODD = [None, "", "  \n\t ", "%% 12 !!", "x", "word " * 30_000]


def texts(words, n, seed, size=40):
    rnd = random.Random(seed)
    return [" ".join(rnd.choices(words, k=size)).capitalize() + "." for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """English and German texts, copies, near copies and odd rows; ids repeat
    and can be null, and ``score`` clashes with a name that operators add."""
    bodies = texts(ENGLISH, 30, 1) + texts(GERMAN, 20, 2)
    rows = [(i, t, "en" if i < 30 else "de", f"s{i % 3}", len(t), 0.5) for i, t in enumerate(bodies)]
    rows += [(100 + i, bodies[0], "en", None, None, None) for i in range(3)]
    rows += [(200 + i, t, None, None, None, None) for i, t in enumerate(ODD)]
    rows += [rows[1], rows[1], (None, bodies[2], None, None, None, None)]
    path = str(tmp_path_factory.mktemp("docs") / "docs.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_languages_and_mixtures(spark, docs):
    model = languages.fit_languages(docs)
    found = {r["text"]: r for r in languages.infer_languages(docs, model, ["text", "lang"]).collect()}
    assert all(r["lang_pred"] == r["lang"] for r in found.values() if r["lang"])
    assert all(found[t]["lang_pred"] == "und" and found[t]["score"] == 0 for t in ODD[:4])
    both = spark.createDataFrame([(" ".join(texts(ENGLISH, 9, 5) + texts(GERMAN, 9, 6)),)], "text string")
    mixed = languages.infer_languages(both, model, []).first()
    assert {s["lang"] for s in mixed["languages"]} == {"en", "de"}
    assert 0.3 < min(s["share"] for s in mixed["languages"])
    kept = languages.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4


def test_texts_in_no_known_language_go(spark, docs):
    """Random letters go; texts that mix known languages, or hold some random letters, stay."""
    rnd = random.Random(12)
    noise = "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz  ", k=400))
    english, german = texts(ENGLISH, 2, 13)[0], texts(GERMAN, 1, 14)[0]
    rows = [("noise", noise), ("mixed", f"{english} {german}"), ("partly", f"{english} {german} {noise[:80]}"),
            ("short", "zq"), ("null", None)]
    kept = languages.keep_identified(spark.createDataFrame(rows, "name string, text string"), languages.fit_languages(docs))
    assert {r["name"] for r in kept.collect()} == {"mixed", "partly", "short"}


def test_mix_reaches_its_targets(spark, docs):
    rows = docs.select("doc_id", "source", mixing.order_key(1, "doc_id", "text").alias("key"),
                       mixing.word_count(F.col("text")).alias("size"))
    sources, shards = mixing.plan_mix(rows, [5, 2, 1], shard_words=500)
    taken = mixing.take_mix(rows, sources, shards)
    assert taken.where("taken > 2 * size").isEmpty() and taken.count() == docs.count()
    for r in taken.groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("t")).collect():
        assert abs(r["n"] - r["t"]) <= max(10, 0.02 * r["t"])
    # Texts are never cut, so a source misses its target by half a text at most.
    mix = mixing.mixed_documents(docs, [5, 2, 1])
    assert mix.columns == docs.columns and mix.exceptAll(docs.union(docs)).isEmpty()
    size = mixing.word_count(F.col("text"))
    got = {r["source"]: r["n"] for r in mix.groupBy("source").agg(F.sum(size).alias("n")).collect()}
    sources, _ = mixing.plan_mix(rows, [5, 2, 1])
    longest = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.max(size).alias("n")).collect()}
    for r in sources.collect():
        assert abs(got.get(r["source"], 0) - r["target"]) <= longest[r["source"]] / 2 + 0.02 * r["target"] + 10


@pytest.mark.parametrize("n", [30, 900])
def test_mix_keeps_texts_whole(spark, tmp_path, n):
    bodies = [f"{i} " + " ".join(["word"] * (30 + i % 17)) for i in range(n)]
    path = str(tmp_path / "docs.parquet")
    spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(bodies)],
                          "doc_id long, text string, source string").write.parquet(path)
    mix = [r["text"] for r in mixing.mixed_documents(spark.read.parquet(path), [1], share=0.5).collect()]
    wanted = sum(len(t.split()) for t in bodies) / 2
    assert set(mix) <= set(bodies) and abs(sum(len(t.split()) for t in mix) - wanted) < 0.01 * wanted + 3 * 25


def test_seats_equal_the_highest_quotients(spark):
    rnd = random.Random(8)
    votes = {i: rnd.random() ** 4 * 1000 for i in range(40)}
    parties = spark.createDataFrame([(i, v) for i, v in votes.items()], "id int, v double")
    for seats in (1, 17, 400):
        quotients = sorted(((v / (2 * k + 1), i) for i, v in votes.items() for k in range(seats)), reverse=True)
        want = Counter(i for _, i in quotients[:seats])
        got = {r["id"]: r["seats"] for r in mixing.apportion(parties, "v", seats, ["id"]).collect()}
        assert got == {i: want[i] for i in votes}


def test_benchmark_windows(spark, docs):
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(6)]
    bodies = [" ".join(rnd.choices(vocabulary, k=60)) for _ in range(40)]
    items = [(i, " ".join(rnd.choices(vocabulary, k=k))) for i, k in enumerate([1, 3, 4, 5, 12, 0])]
    items += [(6, bodies[3][:80].upper()), (7, None), (None, "w1")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate([*bodies, *ODD])), "doc_id long, text string")
    for block_words in (300_000, 20):
        got = decontaminate.benchmark_matches(rows, benchmark, ["text"], block_words=block_words).collect()
        for r in got:
            words = re.findall(r"[^\W_]+", (r["text"] or "").lower())
            hit, found = set(), set()
            for item, text in items[:7]:
                own = re.findall(r"[^\W_]+", text.lower())
                size = min(10, len(own))
                for k in range(len(own) - size + 1 if size else 0):
                    for at in range(len(words) - size + 1):
                        if words[at:at + size] == own[k:k + size]:
                            hit.update(range(at, at + size))
                            found.add(str(item))
            assert (r["n_words"], r["items"]) == (len(words), sorted(found))
            assert {i for s in r["spans"] for i in range(s["start"], s["end"])} == hit
    again = decontaminate.benchmark_matches(rows, benchmark, ["doc_id"], block_words=20)
    assert again.columns == ["doc_id", "n_words", "spans", "items"] and again.count() == len(bodies) + len(ODD)
    clean = decontaminate.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count()


def test_class_model_beats_word_counts(spark, docs):
    train = spark.createDataFrame([(t,) for t in texts(ENGLISH, 200, 7) + texts(GERMAN, 200, 8)], "text string")
    model, words = class_model.fit_class_model(train)
    got = class_model.score_texts(docs, model, words, ["doc_id", "text"]).collect()
    counts = Counter(w for r in train.collect() for w in [*r["text"].lower().split(), None])
    total = sum(counts.values())
    assert len(got) == docs.count()
    for r in got:
        tokens = [*(r["text"] or "").lower().split(), None]
        want = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert r["n_tokens"] == len(tokens) and r["base_score"] == pytest.approx(want)
        assert r["n_known"] == sum(counts[w] > 0 for w in tokens)
    known = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 50]
    assert sum(r["score"] for r in known) > sum(r["base_score"] for r in known)


def test_classes_come_from_neighbours(spark, monkeypatch):
    """Words of two kinds take turns, and their endings say nothing. With all but a few
    words without a unit of their own, most still find the others of their kind."""
    monkeypatch.setattr(class_model, "OWN_UNITS", 12)
    rnd = random.Random(3)
    kinds = [[f"{kind}{i}{'abc'[i % 3]}zz" for i in range(40)] for kind in ("x", "y")]
    rows = [(" ".join(rnd.choice(kinds[i % 2]) for i in range(40)),) for _ in range(300)]
    train = spark.createDataFrame(rows, "text string")
    for frequent in (200_000, 40):
        monkeypatch.setattr(class_model, "FREQUENT", frequent)
        model, others = class_model.fit_class_model(train)
        classes = dict(zip(model.words, model.class_of.tolist())) | {bytes(r["word"]): r["class"] for r in others.collect()}
        of_kind = [{c for w, c in classes.items() if w.startswith(kind)} for kind in (b"x", b"y")]
        assert len(classes) == 81 and not of_kind[0] & of_kind[1]


def test_class_model_is_a_distribution(spark, monkeypatch):
    """After any word, the probabilities of all known words and one unknown word of each class
    sum to one, also when most words are not frequent."""
    monkeypatch.setattr(class_model, "FREQUENT", 12)
    train = spark.createDataFrame([(t,) for t in texts(ENGLISH, 60, 7)], "text string")
    model, others = class_model.fit_class_model(train)
    words = {w: (n, c) for w, n, c in zip(model.words, model.counts.tolist(), model.class_of.tolist())}
    assert len(words) < 14
    words |= {bytes(r["word"]): (r["n"], r["class"]) for r in others.collect()}
    assert {w: n for w, (n, _) in words.items()} == Counter(
        w for r in train.collect() for w in [*r["text"].lower().encode().split(), class_model.END])
    emitted = np.full(len(model.emission), 0.1)
    for n, c in words.values():
        emitted[c] += n + 0.1
    assert np.allclose(emitted, 10 ** model.emission)
    assert np.allclose((10 ** model.transition).sum(axis=1), 1)
    numbers = class_model.Units(model.words, model.suffixes)
    docs = durable(spark.createDataFrame([(t,) for t in [*texts(ENGLISH, 9, 8), "new words only", "", None]], "text string"))
    for row in class_model.score_texts(docs, model, others, ["text"]).collect():
        last, want = model.class_of[0], 0
        for word in class_model.tokens_of((row["text"] or "").encode()):
            ending = model.class_of[numbers[word]]
            n, c = words.get(word, (0, ending))
            want += model.transition[last, c] + np.log10(n + 0.1) - model.emission[c]
            last = ending
        assert row["score"] == pytest.approx(want)


def test_main_text_of_pages():
    body = "This is the first part of the story, and it is long enough to be told from a menu of the page."
    page = f"""<html><head><title>No</title><style>p{{}}</style></head><body><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>{body}<script>var a="</p>";</script>
    <p>Short&nbsp;one <b>bold</b>.<div class='ad'>Buy</div><aside>More</aside></article>
    <div id="comments"><p>{body} says a reader</div><form>Name</form><footer>&copy; us</footer>"""
    assert pages.main_text(page) == f"A & B\n{body}\nShort one bold."
    plain = f"<body><ul><li><a href=x>Home</a><li><a href=y>News</a></ul><p>{body}<p>Brief.<p>{body}<div>Imprint</div>"
    assert pages.main_text(plain).split("\n")[:3] == [body, "Brief.", body]
    assert [pages.main_text(t) for t in (None, "", "<p>", "<!-- x", "<article>")] == [""] * 5


def test_links_inside_an_article_are_text():
    page = """<body><nav><a href=x>Home</a></nav><article><h2>Sources</h2><p><a href=x>One whole linked paragraph.</a></p>
        <ul><li><a href=y>First source</a></li><li><a href=z>Second source</a></li></ul></article>"""
    assert pages.main_text(page) == "Sources\nOne whole linked paragraph.\nFirst source\nSecond source"


def test_stray_quotes_stay_in_their_tag():
    page = """<article><p title=it's>One <a href="x"">two</a> three.<p data-x='>' class="a>b">Four = "4" > 3.</article>"""
    assert pages.main_text(page) == 'One two three.\nFour = "4" > 3.'


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<a x=\"", "<b></i>", "<svg ", "<!", "<p class='"])
def test_malformed_pages_take_time_in_proportion(piece):
    """A megabyte of one broken piece, with and without an end."""
    start = time.process_time()
    for end in ("", ">", "</b></div>"):
        pages.main_text("<article>Text" + piece * (10 ** 6 // len(piece)) + end)
    assert time.process_time() - start < 30


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><main>{}</main></div>', '<div class="no-sidebar"><article>{}</article></div>',
    '<div class="sidebar"><article>{}</article>Imprint</div>', '<article class="post comments-open">{}</article>',
    '<article>{}</article><div id="comments"><article class="comment">{}</article></div>',
    '<main>{}</main><div class="site-footer">{}</div><nav><article>{}</article></nav>'])
def test_names_of_wrappers_do_not_hide_the_article(page):
    body = "This is the first part of the story, and it is long enough to be told from a menu of the page."
    part = f'<div class="entry-header"><h1>Title</h1></div><p>{body}</p>'
    assert pages.main_text(f"<body>{page.replace('{}', part)}</body>") == f"Title\n{body}"


@pytest.mark.parametrize("body", [
    "Wczoraj wieczorem mieszkańcy miasta spotkali się przed ratuszem, aby porozmawiać o nowym moście przez rzekę.",
    "Вчера вечером жители города собрались перед ратушей, чтобы поговорить о новом мосте через реку.",
    "昨天晚上，城里的居民聚集在市政厅前，讨论横跨河流的新桥。市长说，这座桥将在明年春天开始建造，费用由全市共同承担。"])
def test_main_text_in_languages_without_listed_stop_words(body):
    notice = "This is the notice of the site, and it is in English for all of the readers that are from abroad."
    page = f"<body><ul><li><a href=x>{body}</a></ul><p>{body}<p>{body}<p>{notice}<footer>{body}</footer>"
    assert pages.main_text(page) == f"{body}\n{body}\n{notice}"
    assert pages.main_text(f"<body><p>{body}") == body


def test_fingerprints_and_groups(spark, docs):
    def expected(text):
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0
    rows = near_duplicates.with_component(docs, ["text", "doc_id"]).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["fingerprint"] & (1 << 64) - 1 == expected(r["text"])
    one = near_duplicates.one_of_each(docs)
    assert one.columns == docs.columns and one.count() == len({r["component_id"] for r in rows})


@pytest.mark.parametrize("large_bucket", [64, 3])
def test_all_close_fingerprints_are_joined(spark, monkeypatch, large_bucket):
    """Up to two flipped bits anywhere, in small and in large groups."""
    monkeypatch.setattr(near_duplicates, "LARGE_BUCKET", large_bucket)
    rnd = random.Random(5)
    values = set()
    for _ in range(60):
        base = rnd.getrandbits(64)
        values |= {base, *(base ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for _ in range(6))}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    component = {v: v for v in signed}
    for a, b in combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {k: low if c == high else c for k, c in component.items()}
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {r["node"]: r["component"] for r in connected_components(near_duplicates.close_pairs(prints)).collect()}
    assert {v: got.get(v, v) for v in signed} == component


def test_secrets_and_learned_formats(spark):
    rnd = random.Random(6)
    # Made-up credentials.
    keys = ["".join(rnd.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(i, f'é token = "{k}" and API_KEY: short') for i, k in enumerate(keys)]
    rows += [(90, "AKIA" + "Q7" * 8), (91, "see " + keys[0][:20] + keys[1][:19] + " there"), (92, None), (93, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    formats = secret_scan.fit_formats(docs)
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]]
             for r in secret_scan.scan_secrets(docs, formats, ["doc_id"]).collect()}
    assert found[0] == [(2, 51, "assign"), (11, 51, "hex")] and found[90] == [(0, 20, "access")]
    assert found[92] == found[93] == []
    near = keys[2][:31] + "Z" + keys[2][31:]
    assert secret_scan.find_secrets("plain words only, 4929123412341234", formats) == []
    assert all(s[2] == secret_scan.LEARNED for s in secret_scan.find_secrets(near, formats))
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs, formats).collect()}
    assert clean[0] == 'é [secret]" and API_KEY: short' and clean[92] is None and clean[93] == ""


def test_short_secrets_standing_alone(spark):
    rnd = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Made-up credentials.
    keys = ["Xk29sLq7", *("".join(rnd.choices(letters + letters.upper() + "0123456789", k=rnd.randint(8, 12)))
                          for _ in range(80))]
    plain = ("The checkpoint3 of version2 runs on windows10 with python3 since section12 and covid-19, "
             "and nothing else about these ordinary sentences is secret or strange to readers.")
    rows = [(i, f"password={k} {plain}") for i, k in enumerate(keys)] + [(100, "use Xk29sLq7 to enter"), (101, plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs, secret_scan.fit_formats(docs)).collect()}
    assert clean[100] == "use [secret] to enter" and clean[101] == plain


def test_each_notice_gets_its_own_label(spark):
    around = "Some words stand before it. {} And some more words stand after it."
    notice = "You can change it under the terms of the GNU {}General Public License as published."
    texts = {"gpl": notice.format(""), "lgpl": notice.format("Lesser "), "agpl": notice.format("Affero "),
             "mit": "The above copyright notice and this permission notice shall be included in all copies",
             "own": "Nobody may copy the recipes of this house without asking the cook first."}
    texts["mit"] += " or substantial portions of the Software."
    docs = spark.createDataFrame([(k, around.format(t)) for k, t in texts.items()] + [
        ("both", around.format(texts["gpl"] + " " + texts["mit"]))], "name string, text string")
    found = {r["name"]: set(r["labels"]) - set(r["phrase_labels"])
             for r in licenses.scan_licenses(docs, ["name"]).collect()}
    assert found == {"gpl": set(), "lgpl": {"lgpl"}, "agpl": {"agpl"}, "mit": {"mit"}, "own": set(), "both": {"mit"}}
    own = spark.createDataFrame([("house", texts["own"])], "label string, text string")
    found = {r["name"]: r["labels"] for r in licenses.scan_licenses(docs, ["name"], notices=own).collect()}
    assert found["own"] == ["house"] and found["mit"] == [] and found["gpl"] == ["gpl"]


def test_phrases_against_a_plain_search(spark):
    """Random texts of the phrases' own words."""
    rnd = random.Random(8)
    words = "cc by general public license all rights reserved x".split()
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 60)))) for i in range(80)]
    found = {r["i"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "i int, text string"), ["i"]).collect()}
    for i, text in rows:
        split = text.split()
        at = [(p, label) for label, phrase in licenses.PHRASES for p in range(len(split))
              if split[p:p + len(phrase.split())] == phrase.split()]
        places = [p for p, _ in at]
        assert (found[i]["n_phrases"], found[i]["first_word"], found[i]["last_word"], found[i]["n_words"]) == (
            len(at), min(places, default=None), max(places, default=None), len(split))
        assert found[i]["phrase_labels"] == sorted({label for _, label in at})


def test_license_phrases_and_notices(spark, docs):
    mit = "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software"
    rows = [(0, "All rights reserved. CC-BY and cc by! all rights Reserved"), (1, mit), (2, "general public  license"),
            (3, None), (4, "all rights are reserved")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    assert (found[0]["n_phrases"], found[0]["first_word"], found[0]["last_word"]) == (4, 0, 8)
    assert found[0]["phrase_labels"] == ["cc-by", "reserved"] and found[2]["phrase_labels"] == ["gpl"]
    assert found[1]["labels"] == ["mit"] and found[1]["phrase_labels"] == [] and found[1]["score"] > 0.75
    assert found[3]["n_words"] == 0 and found[3]["labels"] == found[4]["labels"] == []


def test_weak_labels_tell_noise_from_prose(spark, docs):
    noise = [" ".join(w + "%%%" for w in t.split()) for t in texts(ENGLISH, 60, 9)]
    prose = texts(ENGLISH, 200, 10)
    rows = spark.createDataFrame([(t, t in noise) for t in prose + noise], "text string, noise boolean")
    weights = quality_model.fit_quality(rows)
    found = quality_model.score_quality(rows, weights, ["noise"]).collect()
    assert np.mean([r["kept"] != r["noise"] for r in found]) > 0.95
    odd = quality_model.score_quality(docs, weights, ["doc_id", "text"]).where("trim(text) = '' OR text IS NULL")
    assert odd.where("kept OR score > 0").isEmpty() and odd.count() >= 2
    assert quality_model.fit_quality(rows.limit(0)) is None


def test_quality_of_texts_without_blanks(spark):
    """A news paragraph in Chinese, made up for the test, is judged by the rules that fit it."""
    prose = texts(ENGLISH, 200, 10) + texts(GERMAN, 100, 11)
    noise = [" ".join(w + "%%%" for w in t.split()) for t in texts(ENGLISH, 60, 9)]
    weights = quality_model.fit_quality(spark.createDataFrame([(t,) for t in prose + noise], "text string"))
    news = "昨天晚上，城里的居民聚集在市政厅前，讨论横跨河流的新桥。市长说，这座桥将在明年春天开始建造，费用由全市共同承担。"
    marked = "".join(news[i:i + 2] + "%%% " for i in range(0, len(news), 2))
    rows = spark.createDataFrame([("news", news), ("noise", marked)], "name string, text string")
    assert {r["name"]: r["kept"] for r in quality_model.score_quality(rows, weights, ["name"]).collect()} == {
        "news": True, "noise": False}


def test_line_rules(spark):
    menu = "home news sport weather travel food and all the other parts of this site for you"
    unique = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(60)]
    rows = [(i, f"{menu}\n{t}", "a") for i, t in enumerate(unique)]
    rows += [(100, f"{menu}\n{menu.upper()}\nsome few words more", "a"), (101, f"{menu} but not as a line of its own " * 2, "a")]
    rows += [(200 + i, t, None) for i, t in enumerate(ODD)] + [(300 + i, " ".join(ENGLISH * 2) + f" {'z' * i}", "b") for i in range(3)]
    found = {r["doc_id"]: r for r in line_rules.apply_line_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1), ["doc_id"]).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["kept"] and found[i]["removed_words"] == 16 for i in range(60))
    assert not found[100]["base_failed"] and not found[100]["kept"]
    for doc_id, text, _ in rows:
        words = (text or "").split()
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        assert (found[doc_id]["n_words"], found[doc_id]["n_repeat_words"]) == (len(words), len(repeated))
        assert found[doc_id]["word_chars"] == sum(map(len, words))


def test_frequent_lines_go_from_hosts_of_any_size(spark):
    menu = " ".join(f"menu{i}" for i in range(20))
    rows = [(host, i, f"{menu if i < n else 'no menu'}\n" + " ".join(f"{host}{i}x{j}" for j in range(30)))
            for host, n, size in (("small", 7, 7), ("large", 7, 5000), ("rare", 6, 6)) for i in range(size)]
    found = line_rules.apply_line_rules(
        spark.createDataFrame(rows, "source string, doc_id long, text string"), ["source", "doc_id"])
    removed = found.where("doc_id < 6").groupBy("source").agg(F.min("removed_words"), F.max("removed_words")).collect()
    assert {tuple(r) for r in removed} == {("small", 20, 20), ("large", 20, 20), ("rare", 0, 0)}


def test_frequent_lines_are_cut_and_the_rest_is_judged(spark):
    menu = "Home and news and sport and all the other parts"
    long, short = (" ".join(f"w{j}" for j in range(n)) for n in (30, 15))
    rows = [(i, f"{menu}\n{long} {i}\n  {menu.upper()} ") for i in range(8)] + [(8, f"{menu}\n{short}"), (9, f"{long}\n\nend")]
    found = {r["doc_id"]: r for r in line_rules.apply_line_rules(
        spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string"), ["doc_id"]).collect()}
    assert [found[i]["left_text"] for i in range(10)] == [f"{long} {i}" for i in range(8)] + [short, rows[9][1]]
    # 15 of 25 words are over half, but too few to stand alone.
    assert [found[i]["kept"] for i in range(10)] == [True] * 8 + [False, True] and not found[8]["base_failed"]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model, words = class_model.fit_class_model(none)
    weights = quality_model.fit_quality(none)
    rows = none.select("source", F.lit(1).cast("long").alias("key"), F.lit(1).cast("long").alias("size"))
    results = [
        languages.infer_languages(none, languages.fit_languages(none), ["doc_id"]),
        mixing.take_mix(rows, *mixing.plan_mix(rows, [1])), mixing.mixed_documents(none, [5, 2, 1]),
        decontaminate.benchmark_matches(none, benchmark, ["doc_id"]),
        class_model.score_texts(none, model, words, ["doc_id"]),
        pages.extract_pages(none, ["doc_id"], "text"), near_duplicates.one_of_each(none),
        secret_scan.redact_secrets(none, secret_scan.fit_formats(none)),
        licenses.scan_licenses(none, ["doc_id"]), quality_model.score_quality(none, weights, ["doc_id"]),
        line_rules.apply_line_rules(none, ["doc_id"])]
    assert all(r.count() == 0 for r in results)
    assert decontaminate.benchmark_matches(docs, benchmark, ["doc_id"]).where("size(items) > 0").isEmpty()
