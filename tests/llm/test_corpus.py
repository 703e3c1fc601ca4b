"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from commute_rewards.llm import (
    bpe, components, gru, inner_product, language, lines, mixing, neighbours, quality, repeats, scoring, simhash)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def corpus():
    """Invented texts with copies, a null, an empty and a wordless one, a very long one and a shared passage."""
    rng = random.Random(4)
    english, french = ["the", "of", "and", "thing", "other", "with"], ["le", "été", "où", "chose", "autre", "avec"]
    rows = []
    for i in range(120):
        known = french if i % 3 == 0 else english
        text = " ".join(rng.choice(known) + rng.choice(["", "s", "er"]) for _ in range(rng.randint(3, 90)))
        rows.append([i, text, "fr" if known is french else "en", f"s{i % 4}"])
    passage = " ".join(f"w{n}" for n in range(50))
    for i in (7, 30, 90):
        rows[i][1] += "\n" + passage + "\nline number %d" % i
    rows[11][1] = rows[10][1]
    rows[12][1], rows[13][1], rows[14][1] = None, "", " \t\n "
    rows[15][1] = "long " * 20000
    rows[16][2] = rows[17][3] = None
    return [(*row, len(row[1] or "")) for row in rows]


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, DOCUMENTS)


def test_language_is_learned_and_held_out_texts_are_told_apart(documents):
    clashing = documents.withColumn("score", F.lit("x")).withColumn("lang_pred", F.lit(1)).withColumn("has_letter", F.lit(5))
    model = language.fit_languages(documents.where("doc_id % 4 <> 2"), steps=60)
    rows = {r.doc_id: r for r in language.identify_languages(clashing, model).collect()}
    held = [r for i, r in rows.items() if i % 4 == 2 and r.lang and r.text and r.text.strip()]
    assert sum(r.lang == r.lang_pred for r in held) / len(held) > 0.9
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (12, 13, 14))
    assert {r.has_letter for r in rows.values()} == {5}


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(2)
    network = gru.ByteGRU.random(3, 2, rng)
    for name in ("inputs", "recurrent", "candidate_bias", "readout", "bias"):
        setattr(network, name, getattr(network, name).astype(float))
    texts = rng.integers(1, 5, (4, 6)).astype(np.uint8)
    texts[0, 4:] = gru.PAD
    labels = np.array([0, 1, 1, 0])
    _, gradients = network.gradients(texts, labels)
    for parameter, gradient in zip(network.parameters(), gradients, strict=True):
        for place in rng.permutation(np.argwhere(np.abs(gradient) > 1e-3))[:8]:
            at, losses = tuple(place), []
            for change in (1e-4, -2e-4):
                parameter[at] += change
                losses.append(network.gradients(texts, labels)[0])
            parameter[at] += 1e-4
            assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(gradient[at], rel=0.02, abs=1e-4)


def test_language_without_labels(documents):
    nothing = language.fit_languages(documents.limit(0))
    assert {r.lang_pred for r in language.identify_languages(documents, nothing).collect()} == {"und"}


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["fine", "prose", "goes", "on"]) + ("!!" if i % 2 else "") for _ in range(30)), 1 - i % 2)
            for i in range(200)] + [(900, None, None), (901, "", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(labelled.where("doc_id < 100"))
    scores = {r.doc_id: (r.score, r.quality) for r in quality.score_quality(labelled, model).collect()}
    assert all((score >= 0.5) == bool(label) for i, (score, label) in scores.items() if 100 <= i < 900)
    assert 0 <= scores[900][0] == scores[901][0] <= 1


def test_mixture_meets_targets_within_limits(spark):
    rows = [(i, "w " * (i % 7 + 1), "abc"[min(i % 9, 2)] if i % 11 else None) for i in range(3000)] + [(-1, None, "empty")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mixture(table, shard_words=1000).toPandas()
    assert len(plan) == len(rows) and plan["shards"].map(len).max() <= 3
    plan["taken"] = plan["size"] * plan["shards"].map(len)
    for _, part in plan.groupby(plan["source"].fillna("-")):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 20
        assert part["target"].iloc[0] <= 3 * part["size"].sum() + 1e-6
    assert abs(plan.drop_duplicates("source")["target"].sum() - plan["size"].sum()) < 1e-3
    loads = Counter(shard for shards, size in zip(plan["shards"], plan["size"]) for shard in shards for _ in range(size))
    assert len(loads) == 16 and max(loads.values()) < 2 * min(loads.values())
    mixed = mixing.mix_documents(table, shard_words=1000)
    assert mixed.columns == table.columns and mixed.count() == plan["shards"].map(len).sum()
    assert mixing.mix_documents(table.limit(0)).count() == 0


def test_mixture_goes_on_after_a_document_that_does_not_fit(spark):
    for long in range(3):
        rows = [(i, "w " * (20_000 if i == long else 200), "a") for i in range(101)]
        rows += [(200 + i, "w " * 200, "b") for i in range(100)]
        table = spark.createDataFrame(rows, "doc_id long, text string, source string")
        plan = mixing.plan_mixture(table, weights=(9, 51)).toPandas()
        part = plan[plan["source"] == "a"]
        assert abs((part["size"] * part["shards"].map(len)).sum() - part["target"].iloc[0]) <= 400


def test_bpe_equals_the_library_and_decodes(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary, library = bpe.Vocabulary.from_file(path), Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ["a<|endoftext|>b", "  x  \n\n y\t\x1c z\x85", "Ⅷ½²٣ l'été 🙂🙂", "a" * 3000, ""]
    texts += ["".join(rng.choice("abcdehtin sr .,'\n1é€ ") for _ in range(100)) for _ in range(300)]
    ids, ends = bpe.Encoder(vocabulary).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]
    decoded = bpe.decode_tokens(bpe.encode_texts(documents, vocabulary), vocabulary)
    for both in (decoded, bpe.encode_texts(documents, vocabulary, decode=True)):
        assert both.where("decoded <> coalesce(text, '') or decoded is null").count() == 0


def test_near_duplicates_by_brute_force(documents):
    found = simhash.near_duplicates(documents).toPandas().sort_values("doc_id")
    codes, ids = found["fingerprint"].to_numpy().view(np.uint64), found["doc_id"].to_numpy()
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 2
    reach = ids.copy()
    for _ in ids:
        reach = np.where(near, reach[None], ids.max() + 1).min(1)
    assert found["component_id"].tolist() == reach.tolist()
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_index_search_in_a_large_group():
    rng = np.random.default_rng(0)
    codes = np.unique(rng.integers(0, 1 << 12, 3000).astype(np.uint64))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    query, found = simhash.GrayIndex(codes).search(codes, np.zeros(len(codes), int), np.full(len(codes), len(codes) - 1), 2)
    assert len(query) == (np.bitwise_count(codes[:, None] ^ codes[None]) <= 2).sum()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 91), (7, 7), (5, None)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {91: 90}


def test_repeats_by_brute_force(documents, corpus):
    window = 10
    spans = Counter(tuple(words(r[1])[i : i + window]) for r in corpus for i in range(len(words(r[1])) - window + 1))
    found = {r.doc_id: r for r in repeats.remove_repeats(documents, window=window).collect()}
    for key, text, *_ in corpus:
        every = words(text)
        gone = set()
        for i in range(len(every) - window + 1):
            if spans[tuple(every[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(every) if i not in gone).decode()
        assert (found[key].n_words, found[key].n_removed, found[key].kept) == (len(every), len(gone), kept)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("common", [20, 10_000])
def test_lines_by_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(lines, "COMMON", common)
    rng = random.Random(6)
    base = ["".join(rng.choice("abcdef ") for _ in range(30)) for _ in range(12)]
    rows = []
    for i in range(40):
        some = []
        medium = [base[i % 3][: rng.randint(10, 25)] + rng.choice(["", "x", "yz"]) for _ in range(3)]
        for _ in range(3):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                line[rng.randrange(len(line))] = rng.choice(["x", "", "yz"])
            some.append("".join(line))
        rows.append((i, "\n".join([*some, "short", " ", f"short{i % 30}", *medium]), "kept"))
    rows += [(90, None, "kept"), (91, "", "kept")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_links string")
    seen, expected = [], {}
    for key, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip() or not any(
                    distance(line, other) <= min(2, len(line) // 12, len(other) // 12) for other in seen if other.strip()):
                kept.append(line)
            seen.append(line)
        expected[key] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in lines.remove_repeated_lines(table).collect()} == expected


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_edit_distance(most):
    rng = random.Random(most)
    pairs = [["".join(rng.choice("ab") for _ in range(rng.randint(0, 9))).encode() for _ in range(2)] for _ in range(500)]
    found = lines.within_distance([a for a, _ in pairs], [b for _, b in pairs], most)
    assert found.tolist() == [distance(a, b) <= most for a, b in pairs]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(400)]
    rows[100:130] = [(i, rows[50][1]) for i in range(100, 130)]
    rows += [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [0.0] * 8), (1050, [1.0])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_inner_products_by_brute_force(vectors):
    rows, table = vectors
    usable = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows if i < 400 or i == 1003}
    found = {}
    for r in inner_product.top_inner_products(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        assert found[q] == [(i, -s) for s, i in scores[:5]]
    assert inner_product.top_inner_products(table.limit(0)).count() == 0


def test_neighbours_recall_and_ties(vectors):
    rows, table = vectors
    usable = {i: np.array(v) for i, v in rows if i < 400}
    found = neighbours.nearest_neighbours(table, every=50).toPandas()
    hits = 0
    for q in range(0, 400, 50):
        nearest = sorted((float(np.linalg.norm(usable[q] - v)), i) for i, v in usable.items() if i != q)[:10]
        mine = found[found["query_id"] == q]["vec_id"].tolist()
        hits += len({i for _, i in nearest} & set(mine))
    assert hits >= 72
    assert found[found["query_id"] == 50].sort_values("rank")["vec_id"].tolist() == list(range(100, 110))
    assert neighbours.nearest_neighbours(table.limit(0)).count() == 0


def test_a_crowded_bucket_is_spread(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 20)
    rng = np.random.default_rng(5)
    close = {i: 1 + rng.normal(size=4) * 1e-6 for i in range(400)} | {i: rng.normal(size=4) * 9 for i in range(400, 600)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in close.items()], "vec_id long, embedding array<double>")
    search, sizes = neighbours._searcher(10), spark.sparkContext.accumulator(0)

    def watched(asked, held):
        sizes.add(int(held.num_rows > 300))
        return search(asked, held)

    monkeypatch.setattr(neighbours, "_searcher", lambda most: watched)
    found = neighbours.nearest_neighbours(rows, every=100).toPandas()
    assert sizes.value == 0
    nearest = sorted((float(np.linalg.norm(close[100] - v)), i) for i, v in close.items() if i != 100)[:10]
    assert found[found["query_id"] == 100].sort_values("rank")["vec_id"].tolist() == [i for _, i in nearest]


def test_far_off_queries_find_as_many_neighbours(spark):
    rng = np.random.default_rng(8)
    every = {i: rng.normal(size=8) * (1 if i % 50 else 10.0 ** (i // 50)) for i in range(400)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in every.items()], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, every=50).toPandas()
    assert found.groupby("query_id").size().to_dict() == {q: 10 for q in range(0, 400, 50)}
    for q in (150, 350):
        nearest = sorted((float(np.linalg.norm(every[q] - v)), i) for i, v in every.items() if i != q)[:10]
        assert found[found["query_id"] == q].sort_values("rank")["vec_id"].tolist() == [i for _, i in nearest]


def test_scores_by_brute_force(documents, corpus):
    training = documents.where("doc_id % 5 <> 1")
    tokens = {r[0]: [w.lower() for w in words(r[1])] + [None] for r in corpus}
    counts = Counter(t for i, every in tokens.items() if i % 5 != 1 for t in every)
    total = sum(counts.values())
    level = np.log10(total + 0.5 * (len(counts) + 1))
    for r in scoring.score_texts(documents, training).collect():
        every = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(every), sum(t in counts for t in every), total)
        assert r.base_score == pytest.approx(sum(np.log10(counts[t] + 0.5) - level for t in every))
        assert r.score < 0


def test_rare_contexts_count_as_much_as_frequent_ones(documents, monkeypatch):
    training = documents.where("doc_id % 5 <> 1")
    whole = {r.doc_id: r.score for r in scoring.score_texts(documents, training).collect()}
    monkeypatch.setattr(scoring, "CONTEXTS", 40)
    split = {r.doc_id: r.score for r in scoring.score_texts(documents, training).collect()}
    assert split == pytest.approx(whole, rel=1e-4)


def test_pipeline_keeps_one_copy_of_clean_documents(spark, documents):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), DOCUMENTS)
        assert docs.columns == documents.columns, name
    kept = {r.doc_id for r in docs.collect()}
    assert {7, 30, 90} <= kept and not kept & {12, 13, 14} and len(kept) > 100


def test_pipeline_keeps_documents_without_an_id_of_their_own(spark):
    rng = random.Random(9)
    texts = ["\n".join("".join(rng.choice("abcdefgh ") for _ in range(60)) for _ in range(5)) for _ in range(8)]
    rows = [(i, text, "en", "s", len(text)) for i, text in zip([None, None, None, 4, 4, 4, 5, 6], texts)]
    rows += [rows[0], (7, texts[3], "en", "s", len(texts[3]))]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumns({"row_key": F.lit("own"), "n_links": F.lit(-1)})
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
    assert set(texts) <= {r.text for r in docs.collect()}
    assert {(r.row_key, r.n_links) for r in docs.collect()} == {("own", -1)}
