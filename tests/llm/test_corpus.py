"""The corpus operators on small rows, against brute force or exact expectations.

All texts, names, addresses and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import (
    contamination, extraction, language, near_duplicates, packing, quality, queries, repeated_sentences, repeated_strings, surrogates, toxicity,
)
from roadpulse.llm.common import ship_package

WORDS = [a + b for a in ("ka", "mo", "ri", "ta", "lu", "se") for b in ("n", "pel", "dor", "vis", "gan", "tum", "x", "bri")]


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words))


def docs(spark, rows):
    """Rows of (doc_id, text) with extra columns whose names clash with those the operators add."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumn("quality", F.lit(1)).withColumn("row", F.lit("r")).withColumn("passages", F.lit(2)).withColumn("replaced", F.lit(3))


ODD = [(1, None), (2, ""), (3, " \n\t"), (None, "kan mopel"), (4, prose(1, 400)), (4, prose(1, 400)), (5, "x" * 300_000)]


def test_quality_counts_and_verdicts(spark):
    clean = prose(3, 120)
    rows = [(10, clean), (11, "a b c " * 40), (12, " ".join(w + "###" for w in clean.split())), (13, "x y\nx y\n\nz | #")] + ODD
    df, name = quality.judged(docs(spark, rows))
    got = {r.doc_id: r[name] for r in df.collect()}
    assert name == "quality_" and len(df.collect()) == len(rows)
    assert got[10].kept and not got[11].kept and got[11].n_repeat_words == 120
    assert not got[12].kept and got[12].rejected_by == "symbols"
    assert (got[13].n_words, got[13].word_chars, got[13].n_symbols, got[13].n_dup_lines) == (7, 7, 2, 1)
    assert got[1].n_words == 0 and got[1].base_failed


def test_packing_is_gapless_and_exact(spark):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file()
    rows = ODD + [(100 + i, prose(i, 5 + 37 * i % 900)) for i in range(60)] + [(900, "It's 5½, Straße ΣΑΣ! <|endoftext|> a_b ...\r\n")]
    got = packing.packed_documents(docs(spark, rows), path, 256).toPandas()
    whole = Tokenizer.from_file(path)
    want = []
    for key, text in rows:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(key or -1, i, a, len(ids[a : a + 256]), zlib.crc32(ids[a : a + 256].tobytes())) for i, a in enumerate(range(0, len(ids), 256))]
    got["doc_id"] = got.doc_id.fillna(-1).astype(int)
    assert sorted(got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(want)
    placed = got.sort_values(["sequence_id", "offset"])
    sums = placed.groupby("sequence_id").length
    assert (sums.cumsum() - placed.length == placed.offset).all() and sums.sum().max() <= 256
    assert got.sequence_id.nunique() <= 1.03 * got.length.sum() / 256 + 1


def test_packing_in_several_rounds(spark):
    pieces = spark.range(3000).select("id", (F.col("id") * 7919 % 100 + 1).alias("length"))
    got = packing.packed(pieces, 100, slack=0, rows_per_task=100, fan_in=3).toPandas()
    assert sorted(got.id) == list(range(3000)) and got.groupby("sequence_id").length.sum().max() <= 100
    assert got.sequence_id.nunique() <= 1.05 * got.length.sum() / 100
    assert packing.packed(pieces.where("id < 0"), 100).count() == 0


def test_contamination_finds_exact_and_edited_passages(spark):
    item = prose(77, 45)
    edited = item[:60] + "q" + item[61:150] + item[152:]
    rows = [(20, f"{prose(5, 60)} {item} {prose(6, 60)}"), (21, f"{prose(7, 60)} {edited.upper()}\n{prose(8, 9)}"), (22, prose(9, 300))] + ODD
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (None, prose(9, 40))], "item_id long, text string")
    df, name = contamination.contaminated(docs(spark, rows), benchmark)
    found = {r.doc_id: [(p.item, p.edits > 0) for p in r[name]] for r in df.collect()}
    assert found[20] == [(1, False)] and found[21] == [(1, True)]
    assert not any(v for k, v in found.items() if k not in (20, 21))
    in_blocks, name = contamination.contaminated(docs(spark, rows), benchmark, block_chars=100)
    assert {r.doc_id: [(p.item, p.edits > 0) for p in r[name]] for r in in_blocks.collect()} == found and in_blocks.columns == df.columns
    assert contamination.contaminated(docs(spark, rows), benchmark.limit(0))[0].where(F.size(name) > 0).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base, rows = prose(50, 150).split(), []
    for i in range(40):  # near copies of one text, more than fit in a block
        own = list(base)
        for k in range(i % 5):
            own[(31 * k + 7 * i) % 150] += "ro"
        rows.append((200 + i, " ".join(own)))
    rows += ODD + [(300 + i, prose(1000 + i, 80)) for i in range(20)]
    rule = near_duplicates.Similarity(block=8)
    got = near_duplicates.near_duplicates(docs(spark, rows), rule=rule).toPandas()
    sets = [set(near_duplicates.grams(t, 5).tolist()) for _, t in rows]
    want = []
    for (key, text), own in zip(rows, sets):
        links = sum(bool(own) and text != u and len(own & s) >= 0.8 * len(own | s) for (_, u), s in zip(rows, sets))
        want.append((key or -1, links))
    assert sorted(zip(got.doc_id.fillna(-1).astype(int), got.n_links)) == sorted(want)
    kept = near_duplicates.deduplicated(docs(spark, rows), rule=rule)
    assert kept.count() == got.is_first.sum() == got.class_id.nunique(dropna=False)
    assert kept.columns == docs(spark, rows).columns


def test_surrogates_keep_kind_distinctness_and_coreference(spark):
    rows = [
        (30, "Mail ana.lopez9@site.example.org or +1 (555) 010-9999."), (31, "ana.lopez9@site.example.org at 10.20.30.40"),
        (32, "Mrs Anna Smith met Mr Smith. Card 4111 1111 1111 1111."), (33, 'token = "0123456789abcdef0123"; 10.20.30.41'),
    ] + ODD
    df, name = surrogates.replaced(docs(spark, rows), "test key")
    got = {r.doc_id: r for r in df.collect()}
    assert df.count() == len(rows) and name == "replaced_"
    mail = got[30].text.split()[1]
    assert mail in got[31].text and mail != "ana.lopez9@site.example.org" and mail.endswith(".example.org")
    assert got[30].text.split(" or ")[1].startswith("+1 (") and "010-9999" not in got[30].text
    assert got[31].text.split()[-1] != got[33].text.split()[-1]
    words = got[32].text.split()
    assert words[0] == "Mrs" and words[1] in surrogates.NAMES["female", "latin"].split() and words[2] + "." == words[5]
    digits = [int(c) for c in got[32].text if c.isdigit()]
    assert len(digits) == 16 and sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert got[1].text is None and got[2].text == "" and got[4].text == prose(1, 400)


def test_secrets_are_replaced_in_any_case(spark):
    # All secrets are made up for the test.
    rows = [(34, 'TOKEN = "9233A8EC01B7D4F6"'), (35, "Password: hunter22x"), (36, "API_KEY=Zq8kfm3Lw"), (37, "Key 77AB01CD23EF4590 here")]
    df, name = surrogates.replaced(docs(spark, rows), "test key")
    got = {r.doc_id: r for r in df.collect()}
    shapes = {34: r'TOKEN = "[0-9]{4}[A-F][0-9][A-F]{2}[0-9]{2}[A-F][0-9][A-F][0-9][A-F][0-9]"', 35: "Password: [a-z]{6}[0-9]{2}[a-z]"}
    shapes |= {36: "API_KEY=[A-Z][a-z][0-9][a-z]{3}[0-9][A-Z][a-z]", 37: "Key [0-9]{2}[A-F]{2}[0-9]{2}[A-F]{2}[0-9]{2}[A-F]{2}[0-9]{4} here"}
    for key, text in rows:
        assert got[key][name] == {"secret": 1} and got[key].text != text and re.fullmatch(shapes[key], got[key].text)


def test_surrogates_that_collide_are_drawn_again(spark):
    entities = spark.createDataFrame([(f"{a}@b.org",) for a in "abcdefghijkl"], "entity string")
    got = surrogates.distinct_surrogates(entities, "k").toPandas()
    assert len(got) == got.surrogate.nunique() == 12 and not set(got.surrogate) & set(got.entity)


def test_language_of_held_out_texts(spark):
    other = str.maketrans("aeiou", "öüäeo")
    rows = [(i, prose(i, 40).translate(other) if i % 2 else prose(i, 40), "b" if i % 2 else "a") for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = spark.sparkContext.broadcast(language.learned(df.where("doc_id < 40")))
    got = df.where("doc_id >= 40").select("lang", language.predicted(F.col("text"), model).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 <= r.p.score <= 1 for r in got)
    odd = docs(spark, ODD + [(6, "123 !")]).select("doc_id", language.predicted(F.col("text"), model).alias("p")).collect()
    assert {r.doc_id for r in odd if r.p.lang_pred == "und"} == {1, 2, 3, 6}
    nothing = spark.sparkContext.broadcast(language.learned(df.where("doc_id < 0")))
    assert df.select(language.predicted(F.col("text"), nothing).alias("p")).where("p.lang_pred != 'und'").count() == 0


def test_phrases_equal_a_greedy_parse():
    sample, text = language.folded(prose(1, 60)), language.folded(prose(2, 30))[:250]
    signs = "".join(sorted(set(sample)))
    model = language.LanguageModel(["a"], signs, [language.automaton(sample, signs)], [1.0])
    phrases, at = 1, 0
    for end in range(1, len(text) + 1):
        if text[at:end] not in sample:
            phrases, at = phrases + 1, end - 1
    assert model.phrases([text])[0, 0] == phrases + (text[0] not in sample)


def test_toxicity_and_exact_neighbours(spark):
    rows = [(i, prose(i, 60) + (f" {('grobian', 'schurke')[i % 2]} " if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.learned(df.where("doc_id < 300"))
    got = df.select("doc_id", "toxic", toxicity.scored(F.col("text"), spark.sparkContext.broadcast(index)).alias("s")).where("doc_id >= 300").collect()
    assert all((r.s.score >= 0.3) == bool(r.toxic) for r in got)
    assert all(key % 4 == 0 and key < 300 for r in got if r.toxic for key in r.s.evidence)
    odd = docs(spark, ODD).select(toxicity.scored(F.col("text"), spark.sparkContext.broadcast(index)).alias("s")).collect()
    assert all(0 <= r.s.score < 0.3 for r in odd)


def test_block_max_search_equals_all_cosines():
    draw = np.random.RandomState(4)
    texts = [toxicity.Counter({f"t{t}": int(n) for t, n in zip(draw.choice(30, 5, False), draw.randint(1, 4, 5))}) for _ in range(500)]
    index = toxicity.Examples.of(texts, np.zeros(500), [f"t{i}" for i in range(30)], 10, list(range(500)))
    dense = np.zeros((30, 500))
    for t in range(30):
        own = slice(index.starts[t], index.starts[t + 1])
        dense[t, index.docs[own]] = index.weights[own]
    for text in texts[:40]:
        counts = {index.vocabulary[t]: n for t, n in text.items()}
        terms, weight = index._unit(counts)
        assert np.allclose(index.nearest(counts)[1], np.sort(weight @ dense[terms])[::-1][:10])


PAGE = """<html><head><title>t</title></head><body><div id=top>Site name</div><div class="c1"><div>Home &gt; {n}</div>
<div class="story"><h2>Title&nbsp;{n}</h2><p>First <b>bold
 text {body}<br>more &amp; more<p>Second {body}<ul class="share"><li>Tell</ul></div></div>
<div class="comments"><p>Reader {n}</p></div><footer>End {n}</footer><script>var x = "<p>no</p>";</script></body></html>"""


def test_extraction_learns_where_articles_are(spark):
    rows = [(i, f"http://news.example/{i}", PAGE.format(n=i, body=prose(i, 30))) for i in range(8)]
    rows += [(90, "http://news.example/90", None), (91, None, ""), (92, "x", "<main><p>Only this</main> not that"), (92, "x", "plain <b>text")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("main_text", F.lit(1))
    out, name = extraction.extracted(df)
    got = {r.page_id: r[name] for r in out.where("page_id < 92").collect()}
    assert out.count() == len(rows) and got[90] == got[91] == ""
    for i in range(8):
        assert got[i] == f"Title {i}\n\nFirst bold text {prose(i, 30)} more & more\n\nSecond {prose(i, 30)}"
    assert {r[name] for r in out.where("page_id = 92").collect()} == {"Only this", "plain text"}


@pytest.mark.parametrize("wrapper", ["page has-sidebar", "post comments-open", "sidebar-layout"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_extraction_reads_articles_inside_layout_wrappers(wrapper, inner):
    page = '<body><div class="{w}"><{i} class="text"><p>{b}</p></{i}><div class="share">Tell</div></div><div class="comments">Reader</div></body>'
    pages = [page.format(w=wrapper, i=inner, b=prose(i, 30)) for i in range(4)]
    assert extraction.main_text(pages[0], extraction.article_path(pages)) == prose(0, 30)
    if inner == "article":
        assert extraction.main_text(pages[0], None) == prose(0, 30)


@pytest.mark.parametrize("outer", ["main", "div"])
def test_extraction_keeps_titles_and_leads(outer):
    page = "<body><header>Site</header><{o}><h1>Title {n}</h1><div>{lead}</div><div class=text><p>{b}</p></div></{o}></body>"
    pages = [page.format(o=outer, n=i, lead=prose(i + 50, 8), b=prose(i, 90)) for i in range(4)]
    assert extraction.main_text(pages[1], extraction.article_path(pages)) == f"Title 1\n\n{prose(51, 8)}\n\n{prose(1, 90)}"


def test_extraction_leaves_out_what_all_pages_repeat(spark):
    page = "<body><article><h1>Title {n}</h1><p>{b}</p><p>Get our letter every morning.</p></article></body>"
    rows = [(i, f"http://letters.example/{i}", page.format(n=i, b=prose(i, 30))) for i in range(6)]
    rows += [(i, f"http://copies.example/{i}", page.format(n=i, b=prose(9, 30))) for i in range(10, 14)]  # one article under several titles
    out, name = extraction.extracted(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r[name] for r in out.collect()}
    assert all(got[i] == f"Title {i}\n\n{prose(i, 30)}" for i in range(6))
    assert all(prose(9, 30) in got[i] for i in range(10, 14))


def test_repeated_sentences_lose_all_but_the_first(spark):
    passage = prose(60, 63)
    rows = [(41, f"Own start here. {passage} Own end."), (40, f"{passage} Something else."), (42, prose(61, 90)), (43, passage)] + ODD
    got = {r.doc_id: r for r in repeated_sentences.without_repeats(docs(spark, rows)).collect()}
    assert got[40].n_removed == 0 and got[42].n_removed == 0
    assert got[41].kept_text == "Own start here. Own end." and got[43].kept_text == ""
    assert got[1].n_sentences == 0 and got[1].kept_text == ""
    for _, text in rows:
        assert "".join(repeated_sentences.sentences(text)) == (text or "")


def test_repeated_passages_are_covered_to_their_last_word(spark):
    sized = lambda seed, n: prose(seed, n).replace(".", "") + ". "
    ending, long = sized(62, 12) + sized(63, 10) + sized(64, 8), sized(65, 57)
    lone = sized(66, 30)  # one sentence of this length is no passage
    rows = [(44, ending + long), (45, "Own start. " + ending), (46, f"Before it. {long}After it."), (47, lone + "One."), (48, lone + "Two.")]
    rows += [(49, long[:-2] + " kan mopel ridor. Other end.")]
    got = {r.doc_id: r for r in repeated_sentences.without_repeats(docs(spark, rows)).collect()}
    assert got[44].kept_text == rows[0][1]
    assert got[45].kept_text == "Own start. " and got[45].n_removed == 3
    assert got[46].kept_text == "Before it. After it." and (got[46].n_sentences, got[46].n_removed) == (3, 1)
    assert got[47].n_removed == got[48].n_removed == 0
    assert got[49].kept_text == " ".join(long[:-2].split()[40:]) + " kan mopel ridor. Other end."


@pytest.mark.parametrize("bucket_bytes", [4_000_000, 300])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeated_strings, "_BUCKET_BYTES", bucket_bytes)  # the small one compares nearly all strings by hash
    shared, tail = prose(70, 60), prose(71, 12)
    rows = [(50, prose(72, 50) + shared), (51, shared[40:] + tail), (52, f"é{prose(73, 40)}{shared[:230]}ß{tail}"), (53, prose(74, 80)), (54, "ab" * 300)]
    rows += [(1, None), (2, ""), (4, prose(1, 100)), (4, prose(1, 100)), (5, "x" * 199), (6, "x" * 199)]
    got = repeated_strings.without_repeats(docs(spark, rows)).collect()
    data, seen = [(t or "").encode() for _, t in rows], {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i : i + 200]] = seen.get(d[i : i + 200], 0) + 1
    want = []
    for (key, _), d in zip(rows, data):
        gone = np.zeros(len(d) + 2, int)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i + 1 : i + 201] = 1
        kept = bytes(b for b, g in zip(d, gone[1:]) if not g)
        want.append((key, len(d), int(gone.sum()), int((np.diff(gone) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == sorted(want)


def test_operators_accept_empty_tables(spark):
    none = docs(spark, ODD).where("doc_id < 0")
    assert quality.judged(none)[0].count() == near_duplicates.near_duplicates(none).count() == near_duplicates.deduplicated(none).count() == 0
    assert surrogates.replaced(none, "k")[0].count() == repeated_sentences.without_repeats(none).count() == repeated_strings.without_repeats(none).count() == 0
    assert packing.packed_documents(none, queries.tokenizer_file(os.environ["TOKENIZER_DIR"])).count() == 0
