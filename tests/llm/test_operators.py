"""The text and vector operators on small rows that hold nulls, empty and repeated texts, and clashing column names."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclean.llm import language_model, line_dedup, line_quality, mixing, neighbours, ngram_join, packing, quality_rules, sharding, subwords, templates

SCHEMA = "doc_id long, text string, source string, key string, size string"
rng = np.random.default_rng(1)
WORDS = ["".join(rng.choice(list("aeioulnrst"), 5)) for _ in range(900)]


def prose(seed: int, n: int = 80) -> str:
    pick = np.random.default_rng(seed).choice(WORDS, n)
    return "\n".join(" ".join(pick[i:i + 20]) for i in range(0, n, 20))


# Made up for the test.
PASSAGE = prose(99, 60)
ROWS = [(i, prose(i), f"s{i % 3}", "x", "y") for i in range(12)] + [
    (20, prose(3), "s0", None, None), (21, prose(4).replace("\n", " \n", 1), None, None, None), (22, None, "s1", None, None), (23, "", None, None, None),
    (24, "eins", "s2", None, None), (24, "eins", "s2", None, None), (None, prose(30), "s0", None, None),
    (25, prose(31) + "\n" + PASSAGE, "s1", None, None), (26, prose(32) + "\n" + PASSAGE + "\n" + prose(33), "s2", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_shards_hold_every_row_once_in_gapless_slots(docs):
    rows = sharding.shuffle_into_shards(docs, 4, bucket_bytes=2000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r[0], r[1]) for r in ROWS)
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(got == list(range(len(got))) for got in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(docs.limit(0), 4).count() == 0


def test_mixture_meets_budgets_and_repeats(docs):
    rows = mixing.plan_mixture(docs, [3.0, 1.0, 2.0], [0.0, 0.5, -0.5]).collect()
    assert len(rows) == len(ROWS)
    assert all(r.taken <= 2 * r.size and len(r.positions) == r.copies and all(0 <= p <= 1 for p in r.positions) for r in rows)
    assert abs(sum(r.taken for r in rows) / sum(r.size for r in rows) - 1.5) < 0.3
    assert mixing.mix_documents(docs, [1.0], [0.0]).columns == docs.columns


def test_later_passages_go_and_first_ones_stay(docs):
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    texts = {r[0]: r[1] for r in ROWS}
    assert got[25] == texts[25] and got[26] == prose(32) + "\n" + prose(33)
    assert got[20] == "" and got[22] is None and got[23] == ""
    assert all(got[i] == texts[i] for i in range(12))


def test_repeated_window_words_match_a_plain_count(spark):
    texts = [" ".join(np.random.default_rng(i).choice(list("abc"), i * 3)) for i in range(30)] + [prose(1) + " " + prose(1), ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.n for r in table.select("doc_id", quality_rules.repeated_window_words(
        F.regexp_extract_all("text", F.lit(r"\S+"), F.lit(0))).alias("n")).collect()}
    for i, text in enumerate(texts):
        words, places = text.split(), {}
        for at in range(len(words) - 7):
            places.setdefault(tuple(words[at:at + 8]), []).append(at)
        assert got[i] == len({j for p in places.values() if len(p) > 1 for at in p for j in range(at, at + 8)})


def test_near_copies_group_as_a_plain_comparison_says(spark):
    rows = [(i, prose(i % 10, 120).replace(WORDS[i], "x", i // 10)) for i in range(60)] + [(60, None), (61, ""), (62, "one two")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    sets = {i: {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if (w := re.findall(r"\S+", t or "")) else set() for i, t in rows}
    name = {i: i for i in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
        if all(name[name[i]] == name[i] for i in name):
            break
    assert got == {i: (len(sets[i]), name[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_short_sets_share_enough_signatures(percent):
    draw = np.random.default_rng(3)
    for _ in range(4000):
        both = draw.integers(0, 1 << 63, draw.integers(4, 14)).astype(np.uint64)
        part = both[:-1]
        if 100 * len(part) >= percent * len(both):
            (a, a_needs), (b, b_needs) = (ngram_join._signatures(np.sort(s), percent) for s in (part, both))
            assert len(np.intersect1d(a, b)) >= max(a_needs, b_needs)


def test_families_need_common_signatures_in_pairs(spark):
    # Each of rows 1 to 40 has one signature in common with the row before and one with the row after; 50 and 51 have two.
    chain = [(i, 2, [i, i + 1]) for i in range(1, 41)]
    # A frequent signature alone ties nothing either, two of them do.
    often = [(i, 2, [900, 2 * i, 2 * i + 1]) for i in range(100, 130)] + [(i, 2, [901, 902]) for i in range(200, 230)]
    rows = spark.createDataFrame([*chain, *often, (50, 2, [800, 801]), (51, 2, [800, 801])], "set_key long, needed int, signatures array<long>")
    got = {r.set_key: r.family for r in ngram_join._families(rows).collect()}
    assert got == {50: 50, 51: 50} | {i: 200 for i in range(200, 230)}


def test_large_families_keep_their_links_when_cut(spark, monkeypatch):
    # Every text has one word more than the one before, so all are linked in one chain over many sizes.
    words = [f"w{i}" for i in range(120)]
    docs = spark.createDataFrame([(n, " ".join(words[:n])) for n in range(20, 121)], "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 8)
    assert {r.component_id for r in ngram_join.similar_groups(docs, 4, 85).collect()} == {20}


def test_only_texts_with_a_family_go_on_to_the_join(spark):
    docs = spark.createDataFrame([(i if i % 7 else None, prose(i, 20)) for i in range(900)], "doc_id long, text string")
    members = docs.where("doc_id % 9 = 0 or doc_id is null").select(ngram_join.document_key().alias("key"))
    likely = ngram_join._likely_members(docs, members)
    assert members.subtract(likely.select(ngram_join.document_key())).isEmpty()
    assert members.count() <= likely.count() < members.count() + 5
    assert ngram_join._likely_members(docs, members.limit(0)).isEmpty()


def test_language_model_samples_rows_without_an_id_like_others(spark):
    texts = [prose(i % 400, 20) for i in range(800)]
    table = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
    got = language_model.score_texts(table, F.lit(True), subwords.read_tokenizer()).collect()
    assert len(got) == 800 and {r.train_tokens for r in got} == {sum(len(text.split()) + 1 for text in texts)}
    assert all(r.doc_id is None and r.n_known == r.n_tokens for r in got)


def test_language_model_learns_pairs_of_words_from_every_training_text(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    texts = {2**60 + i: prose(i, 12) for i in range(3000)} | {1: None, 2: "", 3: "NEVER seen before", None: prose(5, 12)}
    learned = lambda i: i is None or i % 7 != 3
    words = {i: ["<start>", *(text or "").lower().split(), "<end>"] for i, text in texts.items()}
    counts, contexts = Counter(), Counter()
    for i in filter(learned, words):
        for at in range(1, len(words[i])):
            for n in (0, 1):
                counts[tuple(words[i][at - n:at + 1])] += 1
                contexts[tuple(words[i][at - n:at])] += 1
    known = sum(len(gram) == 1 for gram in counts)

    def odds(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (contexts[()] + known + 1)
        weight = language_model.WORD_WEIGHT
        return (counts[gram] + weight * odds(gram[1:])) / (contexts[gram[:-1]] + weight)

    # All words that may follow, with one more for those never seen, share the whole probability.
    vocabulary = [gram[0] for gram in counts if len(gram) == 1] + ["<new>"]
    assert sum(odds(("<start>", word)) for word in vocabulary) == pytest.approx(1)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(table, F.coalesce(F.col("doc_id") % 7 != 3, F.lit(True))).collect()}
    assert got.keys() == texts.keys()
    for i, r in got.items():
        places = range(1, len(words[i]))
        assert (r.n_tokens, r.n_known) == (len(places), sum(counts[words[i][at],] > 0 for at in places))
        assert r.base_score == pytest.approx(sum(math.log10(odds((words[i][at],))) for at in places))
        assert r.score == pytest.approx(sum(math.log10(odds(tuple(words[i][at - 1:at + 1]))) for at in places))


def test_windows_hold_every_id_once(docs):
    tokenizer = subwords.read_tokenizer()
    encoder = subwords.SubwordEncoder(tokenizer)
    table = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack_documents(table, tokenizer, window=64).collect()
    for doc_id, text in {r[0]: r[1] for r in ROWS if r[0] is not None}.items():
        want = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert b"".join(p.ids for p in pieces) == np.array(want, np.uint32).tobytes()
    windows = Counter()
    for r in rows:
        windows[r.sequence_id] += r.length
    assert all(n & (n - 1) == 0 and n <= 64 for n in windows.values())


def test_windows_keep_the_written_order_and_copies_apart(spark, tmp_tables):
    rows = [(i % 60, prose(i % 60, 20 + i % 60)) for i in range(120)]
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_tables}/t")
    pieces = packing.pack_documents(spark.read.parquet(f"{tmp_tables}/t"), subwords.read_tokenizer(), window=512, shard_bytes=20_000).collect()
    seeds = [r.doc_id for r in sorted(pieces, key=lambda r: r.sequence_id) if r.offset == 0]
    assert len(seeds) > 20 and seeds == sorted(seeds)
    assert max(Counter((r.sequence_id, r.doc_id) for r in pieces).values()) == 1
    assert sum(r.length for r in pieces) == sum(r.doc_tokens for r in pieces if r.start == 0)


def test_page_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>t</title></head><body><header>Top</header><nav><a href=/>Home</a></nav><div class="cookie-notice">OK?</div>
        <article><h1>Head &amp; line</h1><p>One<b>two</b><br>three<div class="ad">Buy</div><p>Last  one<script>var a="<p>";</script></article>
        <section id="comments"><p>First!</p></section><footer>End</footer><p"""
    assert templates.main_text(page, set(), set()) == "Head & line\nOnetwo three\nLast one"
    assert templates.main_text(None, set(), set()) == ""


def extracted(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"https://site.example/{i}", html) for i, html in enumerate(pages)]
    found = templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [row.text for row in sorted(found, key=lambda row: row.page_id)]


def test_template_of_a_host_tells_its_articles(spark):
    pages = [f"""<body><div class="top"><a href=/>Home</a> <a href=/all>All</a></div><div class="box">Written by hand since 1990</div>
        <div class="story"><h1>Story {i}</h1><p>{prose(i)}</p><div class="box-{'abcdef'[i]}">Tell a friend</div></div>
        <div class="more"><article><a href=/{i}>Next {i}</a><p>Teaser {i}</p></article></div></body>""" for i in range(6)]
    assert extracted(spark, pages) == [f"Story {i}\n{' '.join(prose(i).split())}" for i in range(6)]
    assert extracted(spark, pages[:1] * 4)[0].startswith("Written by hand since 1990\nStory 0")


def test_names_alone_set_no_article_aside(spark):
    pages = [f"""<body class="no-sidebar"><div class="page social-on"><article class="post comments-open"><p>{prose(i)}</p></article>
        <div class="comments"><p>Comment {i}</p></div></div></body>""" for i in range(4)]
    want = [" ".join(prose(i).split()) for i in range(4)]
    assert extracted(spark, pages) == want
    assert extracted(spark, pages[:1]) == want[:1]


def test_only_shared_containers_make_a_template(spark):
    pages = [(i, "site.example", f"<body><section id={'how-to-' + WORDS[i]}><p>{prose(i)}</p></section></body>") for i in range(20)]
    host = templates.host_templates(spark.createDataFrame(pages, "page long, host string, html string"))
    assert [sorted(row.aside_slots + row.text_slots) for row in host.collect()] == [["", ">body"]]


def test_line_field_tells_shouting_from_prose():
    good, bad = [prose(i) for i in range(40)], [prose(i).upper().replace(" ", "!! ") for i in range(40)]
    tables = [line_quality.line_traits(text)[0] for text in good + bad]
    lengths = np.array([len(t) for t in tables])
    field = line_quality.fit(np.concatenate(tables), lengths, np.repeat(np.arange(80) < 40, lengths))
    scores = line_quality.document_scores(field, [prose(50), prose(51).upper().replace(" ", "!! "), "", None])
    assert scores[0] > 0.7 > 0.3 > scores[1] and 0 <= scores[2] == scores[3] <= 1


def test_neighbours_agree_with_all_products(spark):
    vectors = np.random.default_rng(2).standard_normal((300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, vectors[5].tolist()), (301, None), (302, [0.0] * 8), (303, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5).toPandas()
    every = np.vstack([vectors, vectors[5]])
    hits = []
    for query, found in got.groupby("query_id"):
        scores = every @ every[query]
        scores[query] = -np.inf
        hits += [len(set(np.argsort(-scores)[:5]) & set(found.vec_id)) / 5]
    assert len(hits) == 7 and np.mean(hits) >= 0.9




@pytest.mark.parametrize("n", [1, 2, 300])
def test_short_texts_alone_get_scores(spark, n):
    rows = [(i, ["one", None, ""][i % 3]) for i in range(n)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") != 1, subwords.read_tokenizer()).collect()
    assert sorted(r.doc_id for r in got) == list(range(n))
    for r in got:
        assert r.n_tokens == r.n_known == (2 if r.doc_id % 3 == 0 else 1) and r.score < 0 and r.base_score < 0


def test_one_of_very_many_equal_lines_stays(spark):
    rows = [(1, "the same few words\n" * 100_000), (2, "first\n" + "the same few words\n" * 30 + "last")]
    got = {r.doc_id: (r.text.strip(), r.lines_cut) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("the same few words", 99_999), 2: ("first\nlast", 30)}


def test_subwords_equal_the_tokenizers():
    rng = random.Random(2)
    texts = [None, "", " \n", "<|endoftext|> a <|ENDOFTEXT|>", "don't É 漢字 x\x01y \x7f", "-" * 200, "A1b22, (c)...!"]
    texts += ["".join(chr(rng.randint(32, 126)) for _ in range(rng.randint(1, 30))) for _ in range(2000)]
    encoder = subwords.SubwordEncoder(subwords.read_tokenizer())
    for _ in range(2):  # the second time all words are known
        for text, (ids, lengths) in zip(texts, encoder.encode_words(texts), strict=True):
            assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert lengths.sum() == len(ids) and len(lengths) == len((text or "").encode().split())


def test_rows_without_text_are_spread_over_shards_and_buckets(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "").alias("text"))
    pieces = packing.pack_documents(rows, subwords.read_tokenizer(), window=64, shard_bytes=100 * packing.ROW_BYTES)
    windows = [r["count"] for r in pieces.groupBy("sequence_id").count().collect()]
    # One shard would end with three shorter windows, and each of many shards ends with some.
    assert sum(windows) == 3000 and sum(n < 64 for n in windows) > 10
    sharded = sharding.shuffle_into_shards(rows, 3, bucket_bytes=100 * sharding.ROW_BYTES)
    slots = sharded.groupBy("shard").agg(F.count_distinct("slot").alias("n"), F.max("slot").alias("last")).collect()
    assert sorted((r.shard, r.n, r.last) for r in slots) == [(0, 1000, 999), (1, 1000, 999), (2, 1000, 999)]
