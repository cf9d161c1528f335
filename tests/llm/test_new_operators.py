"""Byte pair encoding, centroid clustering and the manifest against plain versions; more cases of extraction and repeats.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from roadpulse.llm import byte_pairs, centroids, extraction, manifest, queries, repeated_sentences, surrogates
from roadpulse.llm.common import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("scanned", [1 << 20, 61])
def test_slices_and_merges_equal_the_library(monkeypatch, scanned):
    monkeypatch.setattr(byte_pairs, "_SCANNED", scanned)  # the small one carries the state over many parts
    known = byte_pairs.Vocabulary(vocabulary_file())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=known.ranks, special_tokens={})
    draw, letters = random.Random(1), [*"stmdrevl'''   \n\t 　 ab1²½.!-é한中\x1c\x85😀", "'re", "'ll", "'s"]
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(40))) for _ in range(3000)]
    texts += ["", "a" * 5000, "ab" * 3000, "  " * 3000 + "x", "<|endoftext|>", " don't we'll they'VE"]
    assert [ids.tolist() for ids in known.encoded(texts)] == [library.encode_ordinary(t) for t in texts]


def test_tokens_decode_to_the_text_and_to_parts_of_it(spark):
    rows = [(1, None), (2, ""), (3, "It's 5½ — ça va? 한국어 " * 50), (3, "twice"), (3, "twice"), (None, "x" * 300_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit(1))
    found = df.select("text", byte_pairs.tokens(F.col("text"), vocabulary_file()).alias("t")).withColumn("back", byte_pairs.decoded(F.col("t"), vocabulary_file()))
    part = F.struct(F.slice("t.ids", 3, 4).alias("ids"), F.slice("t.starts", 3, 4).alias("starts"))
    got = found.withColumn("part", byte_pairs.decoded(part, vocabulary_file())).collect()
    assert len(got) == len(rows)
    for r in got:
        data, starts = (r.text or "").encode(), [*r.t.starts, len((r.text or "").encode())]
        assert bytes(r.back) == data and len(r.t.ids) == len(r.t.starts)
        assert bytes(r.part) == data[starts[min(2, len(starts) - 1)] : starts[min(6, len(starts) - 1)]]
    assert df.limit(0).select(byte_pairs.tokens(F.col("text"), vocabulary_file())).count() == 0


def plain_clusters(rows, size: int, k: int) -> dict:
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    middles = [v for _, v in sorted(usable, key=lambda r: (sha(f"3:{r[0]}"), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middles))

    for _ in range(10):
        groups = [nearest(v)[1] for _, v in usable]
        for c in range(len(middles)):
            if own := [v for (_, v), g in zip(usable, groups) if g == c]:
                middles[c] = [sum(x) // len(own) for x in zip(*own)]
    return {(i, tuple(v)): (*nearest(v)[::-1], tuple(middles[nearest(v)[1]])) for i, v in usable}


def test_clusters_equal_a_plain_search(spark):
    draw = random.Random(2)
    rows = [(i, [draw.choice((-2.0, 0.0, 0.5, 3.0)) + draw.choice((0, 0.01)) for _ in range(4)]) for i in range(300)]
    rows += [(300, None), (301, [1.0]), (302, [1.0, None, 0.0, 0.0]), (303, [float("nan")] * 4), (304, [float("inf")] * 4), *rows[:20], (305, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    want = plain_clusters(rows, 4, 8)
    got = centroids.clustered(df, "vec_id", "embedding", size=4).collect()
    assert len(got) == 321 and {(r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in got} == {(k[0], *v) for k, v in want.items()}
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    assert all(r.cluster_inertia == sum(o.distance for o in got if o.cluster == r.cluster) for r in got)
    few = centroids.clustered(df.where("vec_id < 3").dropDuplicates(["vec_id"]), "vec_id", "embedding", size=4).collect()
    assert sorted(r.cluster for r in few) == [0, 1, 2] and {r.distance for r in few} == {0}
    assert centroids.clustered(df.limit(0), "vec_id", "embedding", size=4).count() == 0


def plain_tree(hashes: list[str]) -> tuple[str, list]:
    ways, places = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, way in enumerate(ways):
            run, at = hashes[places[i] // 8 * 8 :][:8], places[i] % 8
            way.append((run[:at], run[at + 1 :]))
            places[i] //= 8
        hashes = [sha("".join(hashes[i : i + 8])) for i in range(0, len(hashes), 8)]
    return hashes[0], ways


def test_manifest_equals_plain_trees(spark):
    # One tree needs several levels of blocks; the others end in odd places.
    sizes = {None: 1, "": 8, "de": 9, "en": 1100, "fr": 65, "ä": 513, "zz": 64}
    leaves = [(tree, key, sha(f"{tree}{key}"), sha("changed") if key % 3 == 0 else None) for tree, n in sizes.items() for key in range(n)]
    leaves += [("fr", 3, sha("fr3"), sha("changed")), ("fr", None, sha("none"), None)]  # a repeated and a null key
    df = spark.createDataFrame(random.Random(3).sample(leaves, len(leaves)), "tree string, key long, leaf string, changed string")
    want, roots, trees = {}, [], {}
    for tree in sorted(sizes, key=lambda t: (t is not None, (t or "").encode())):
        own = sorted((r for r in leaves if r[0] == tree), key=lambda r: (r[1] is not None, r[1], r[2]))
        root, ways = plain_tree([r[2] for r in own])
        roots.append(root)
        trees[tree] = own, root, ways
    whole, above = plain_tree(roots)
    want = []
    for (own, root, ways), top in zip(trees.values(), above):
        for (_, key, leaf, changed), way in zip(own, ways):
            folded = changed or leaf
            for before, after in way + top:
                folded = sha("".join(before) + folded + "".join(after))
            want.append((key, leaf, root, whole, sha("".join(h for step in way + top for side in step for h in side)), folded, folded == whole))
    got = [tuple(r) for r in manifest.manifest(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert manifest.manifest(df.limit(0)).count() == 0
    only = manifest.manifest(df.where("tree IS NULL")).first()
    assert only.root == only.leaf and only.proof_sha256 == sha("")


def test_row_digests_tell_null_from_empty(spark):
    df = spark.createDataFrame([(7, "é", None), (7, "", "-")], "id long, a string, b string")
    got = [r[0] for r in df.select(manifest.row_digest(F.col("id"), F.col("a"), F.col("b"))).collect()]
    assert got == [sha("1:72:é-"), sha("1:70:1:-")]


def test_registered_queries_return_their_columns(spark, tmp_path):
    text = "The quick brown fox is here. " * 4
    rows = [(1, text, "en", "web", len(text), "x"), (2, None, None, None, None, "y"), (3, "ABC", "de", "web", 3, "z"), (6, "", "de", None, 0, "z")]
    columns = "doc_id long, text string, lang string, source string, n_chars long, leaf string"
    folder = str(tmp_path)
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    vectors = [(i, [float(i % 5)] * 64, 0) for i in range(30)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")

    tokens = queries.byte_pair_tokens(spark, folder)
    assert tokens.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    got = {r.doc_id: r for r in tokens.collect()}
    known = byte_pairs.Vocabulary(vocabulary_file())
    ids = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=known.ranks, special_tokens={}).encode_ordinary(text)
    assert (got[1].n_tokens, got[1].ids_sha256, got[1].decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(text))
    assert (got[2].n_tokens, got[2].ids_sha256, got[2].decoded_sha256) == (0, sha(""), sha(""))

    clusters = queries.embedding_clusters(spark, folder)
    assert dict(clusters.dtypes) == {
        "vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string",
    }
    first = clusters.where("vec_id = 7").first()
    assert clusters.count() == 30 and (first.distance, first.centroid_sha256) == (0, sha(",".join(["2048"] * 64)))

    proofs = {r.doc_id: r for r in queries.document_proofs(spark, folder).collect()}
    tampered = {d for d in proofs if zlib.crc32(str(d).encode()) % 3 == 0}
    assert {d for d, r in proofs.items() if not r.verified} == {d for d in tampered if d in (1, 3)}
    assert proofs[3].leaf == sha("1:33:web2:de1:33:ABC") and proofs[2].subroot == proofs[2].leaf == sha("1:2----")


def test_extraction_keeps_headings_math_and_text_after_odd_quotes():
    page = (
        "<body><article><h2 id='social-history'>Social</h2><h3 id=related-work>Related</h3><p>Hello <a title='it's here'>link</a> world, we don't go</p>"
        "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='t'>x=2</annotation></math></p><div id='related-work'>More</div></article></body>"
    )
    assert extraction.main_text(page, None) == "Social\n\nRelated\n\nHello link world, we don't go\n\nSo x=2"


def test_extraction_reads_very_deep_and_very_wide_pages(spark):
    deep = "<body><article>" + "<div>a" * 100_000 + "<nav>menu</nav>" + "</div>" * 100_000 + "<p>After</p></article><footer>F</footer></body>"
    wide = "<body><div>" + "".join(f"<p>Paragraph {i} of this long page</p>" for i in range(20_000)) + "</div><footer>F</footer></body>"
    rows = [(i, f"http://deep.example/{i}", deep.replace("After", f"After {i}")) for i in range(3)] + [(i, f"http://wide.example/{i}", wide) for i in range(3, 5)]
    out, name = extraction.extracted(spark.createDataFrame(rows, "page_id long, url string, html string"))
    began = time.time()
    got = {r.page_id: r[name] for r in out.collect()}
    assert got[0].split("\n\n") == ["a"] * 100_000 + ["After 0"] and time.time() - began < 120
    assert got[3].count("\n\n") == 19_999


def test_wrappers_are_learned_from_whole_pages():
    menu = "<div>" + "<span>entry</span> " * 15_000 + "</div>"
    pages = [f"<body>{menu}<div class=text><p>{'own words of this page ' * 9}{i}</p></div><div>Always the same closing words here</div></body>" for i in range(4)]
    assert extraction.main_text(pages[1], extraction.article_path(pages)) == ("own words of this page " * 9 + "1")


def brute_repeats(texts: dict[int, str], run: int = 2, words: int = 6) -> dict[int, str]:
    """Marks every passage of whole sentences that occurred before, however long."""
    seen, kept = {}, {}
    split = {key: repeated_sentences.sentences(t) for key, t in texts.items()}
    places = {}
    for key in sorted(split):
        own = split[key]
        for i in range(len(own)):
            for j in range(i + run, len(own) + 1):
                passage = " ".join(" ".join(own[i:j]).split())
                if len(passage.split()) >= words:
                    places.setdefault(passage, []).append((key, i, j))
    gone = {key: set() for key in split}
    for found in places.values():
        for key, i, j in found[1:]:
            gone[key] |= set(range(i, j))
    return {key: "".join(s for i, s in enumerate(own) if i not in gone[key]) for key, own in split.items()}


def test_repeated_passages_equal_brute_force(spark):
    draw = random.Random(4)
    stock = [" ".join(draw.choice("ka mo ri ta lu se".split()) for _ in range(draw.randrange(1, 7))) + ". " for _ in range(25)]
    texts = {i: "".join(draw.choice(stock) for _ in range(draw.randrange(0, 12))) for i in range(120)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.kept_text for r in repeated_sentences.without_repeats(df, run=2, words=6).collect()}
    assert got == brute_repeats(texts)


def test_long_runs_of_stops_take_no_time():
    began = time.time()
    assert repeated_sentences.sentences("." * 300_000) == ["." * 300_000] and time.time() - began < 1
    assert np.array([len(repeated_sentences.sentences(s)) for s in ("a. b", "a.b", '"A." b', "a\nb", " \n")]).tolist() == [2, 1, 2, 2, 1]


def test_grouped_numbers_are_no_phone_numbers(spark):
    """All numbers here are made up."""
    kept = ["It cost 25 000 000 euros.", "About 12.345.678 people came.", "125 000 000 000 bytes", "1 234 567 890 stars"]
    changed = ["Call +1 (017) 555-7713 now", "Call 030 555 7713 now", "Call 612-555-0199 now"]
    df = spark.createDataFrame(list(enumerate(kept + changed)), "doc_id long, text string")
    got = [r.text for r in surrogates.replaced(df, "k")[0].orderBy("doc_id").collect()]
    assert got[: len(kept)] == kept and all(a != b for a, b in zip(got[len(kept) :], changed))
    assert queries.surrogate_key(spark) == queries.surrogate_key(spark) != ""
