"""Test the product index and the jobs that query it against brute-force search."""

import itertools
from collections import Counter, defaultdict
from datetime import datetime
from unittest.mock import Mock

import numpy as np
import pytest

from aislewise.models.product_index import IndexSettings, ProductIndex
from aislewise.models.word_model import WordModel
from aislewise.plans import demand, index
from aislewise.plans.demand_sql import COHORT_TERMS
from aislewise.plans.index_sql import index_entries_where
from aislewise.plans.steps.names import product_cells
from aislewise.plans.words_sql import IS_NONZERO, SEARCH_VECTORS, STORED_VECTORS
from aislewise.streaming.searches import stream_search_matches
from aislewise.streaming.searches_sql import SEARCHES_WITH_TERMS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    count_scanned_rows,
    settings,
    sql_rows,
    stopping_at,
    collect_sorted,
    to_normalized_matrix,
)

TOLERANCE = 0.00001


class BruteForceIndex:
    """Exact nearest-neighbour search over one country's indexable products."""

    def __init__(self, data_dir, country_id=1):
        entries = sql_rows(data_dir, index_entries_where("country_id IS NOT NULL"))
        self.entries = {
            r["product_id"]: r for r in entries if r["country_id"] == country_id
        }
        self.place = {product_id: i for i, product_id in enumerate(self.entries)}
        self.matrix = to_normalized_matrix(
            row["vector"] for row in self.entries.values()
        )

    def cosines(self, vector):
        return self.matrix @ to_normalized_matrix([vector])[0]

    def count_hits(self, vector, results, k):
        """Validate (product_id, cosine) results and count those in the exact top k."""
        cosines = self.cosines(vector)
        product_ids, scores = zip(*results)
        assert len(set(product_ids)) == len(product_ids) == min(k, len(cosines))
        assert list(scores) == sorted(scores, reverse=True)
        assert np.allclose(
            scores, cosines[[self.place[product_id] for product_id in product_ids]]
        )
        return sum(
            cosine >= np.sort(cosines)[-len(results)] - TOLERANCE for cosine in scores
        )


def load_term_vectors(data_dir):
    rows = sql_rows(data_dir, f"FROM ({SEARCH_VECTORS}) WHERE {IS_NONZERO}")
    return {row["term"]: row["vector"] for row in rows}


def ranked_lists(rows, query_col, item_col):
    rankings = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank_no):
        rankings[row[query_col]].append((row[item_col], row.cosine))
        assert row.rank_no == len(rankings[row[query_col]])
    return rankings


@pytest.fixture(scope="module")
def store_dir(spark, data_dir, tmp_path_factory):
    """Build the index once and return its store directory."""
    store_path = str(tmp_path_factory.mktemp("store"))
    index.product_index_build(spark, data_dir, store_dir=store_path)
    return store_path


@pytest.fixture
def no_rebuild(monkeypatch):
    monkeypatch.setattr(
        ProductIndex, "build", lambda *_: pytest.fail("the index was rebuilt")
    )


@pytest.mark.usefixtures("no_rebuild")
class TestStoredIndex:
    def test_similar_products(self, spark, data_dir, store_dir):
        exact = BruteForceIndex(data_dir)
        rows = index.similar_products(spark, data_dir, store_dir=store_dir).collect()
        rankings = ranked_lists(rows, "product_id", "similar_id")
        assert rankings.keys() == exact.entries.keys()
        hits = sum(
            exact.count_hits(exact.entries[p]["vector"], rankings[p], 10)
            for p in rankings
        )
        assert hits / len(rows) >= 0.9
        for row in rows:
            entry = exact.entries[row.similar_id]
            assert row.similar_name == entry["product_name"]
            assert row.similar_category == entry["category_path"]

    def test_search_product_matches(self, spark, data_dir, store_dir):
        exact = BruteForceIndex(data_dir)
        vectors = load_term_vectors(data_dir)
        rows = index.search_product_matches(
            spark, data_dir, store_dir=store_dir
        ).collect()
        rankings = ranked_lists(rows, "term", "product_id")
        assert rankings.keys() == vectors.keys()
        assert (
            sum(exact.count_hits(vectors[t], rankings[t], 10) for t in rankings)
            / len(rows)
            >= 0.9
        )
        assert all(
            r.product_name == exact.entries[r.product_id]["product_name"] for r in rows
        )

    def test_stream_search_matches(self, spark, data_dir, store_dir):
        exact = BruteForceIndex(data_dir)
        vectors = load_term_vectors(data_dir)
        log_df = stream_search_matches(spark, data_dir, store_dir=store_dir)
        assert_matches_sql(
            log_df.drop("product_id", "cosine"), data_dir, SEARCHES_WITH_TERMS
        )
        matches = log_df.select("term", "product_id", "cosine").distinct().collect()
        assert len({row.term for row in matches}) == len(matches)
        assert all(
            row[1:] == (None, None) for row in matches if row.term not in vectors
        )
        hits = [
            exact.count_hits(vectors[r.term], [r[1:]], 1)
            for r in matches
            if r.term in vectors
        ]
        assert np.mean(hits) >= 0.9

    def test_recall_report(self, spark, data_dir, store_dir):
        exact = BruteForceIndex(data_dir)
        keywords = sql_rows(data_dir, f"FROM ({STORED_VECTORS}) WHERE {IS_NONZERO}")
        vectors = {row["word"]: row["vector"] for row in keywords}
        rows = index.index_recall_report(spark, data_dir, store_dir=store_dir).collect()
        assert sorted(row.word for row in rows) == sorted(vectors)
        for row in rows:
            cosines = exact.cosines(vectors[row.word])
            assert row.last_cosine == pytest.approx(np.sort(cosines)[-10], abs=1e-6)
            assert row.found_ids == sorted(set(row.found_ids))
            scores = cosines[[exact.place[product_id] for product_id in row.found_ids]]
            assert row.n_hits == sum(scores >= row.last_cosine - TOLERANCE)
            assert (row.n_exact, len(scores), row.recall) == (10, 10, row.n_hits / 10)
        assert np.mean([row.recall for row in rows]) >= 0.9

    def test_tuning_report(self, spark, data_dir, store_dir):
        rows = sorted(
            index.index_tuning_report(spark, data_dir, store_dir=store_dir).collect()
        )
        for previous, current in zip(rows, rows[1:]):
            if previous.density == current.density:
                assert 0 < previous.recall <= current.recall <= 1
                assert 0 < previous.pair_share <= current.pair_share <= 1
        (recommended,) = [row for row in rows if row.is_recommended]
        assert recommended.pair_share == min(
            row.pair_share for row in rows if row.recall >= 0.95
        )

        defaults = IndexSettings()
        same_density = [row for row in rows if row.density == defaults.density]
        (default_row,) = [
            r for r in same_density if r.n_probes == defaults.probes_among(r.n_cells)
        ]
        assignments = product_cells(spark, data_dir, store_dir=store_dir).collect()
        sizes = Counter(row.cell for row in assignments)
        assert (default_row.n_cells, default_row.n_products) == (
            len(sizes),
            sizes.total(),
        )
        assert default_row.largest_cell_share == max(sizes.values()) / sizes.total()

    def test_product_families(self, spark, data_dir, store_dir):
        exact = BruteForceIndex(data_dir)
        rows = index.product_families(spark, data_dir, store_dir=store_dir).collect()
        assert sorted(row.product_id for row in rows) == sorted(exact.entries)
        families = defaultdict(list)
        for row in rows:
            families[row.family_id, row.family_size].append(row.product_id)

        cosines = exact.matrix @ exact.matrix.T
        labels = np.zeros(len(rows), dtype=np.int64)
        for (family_id, size), members in families.items():
            assert (family_id, size) == (min(members), len(members))
            indices = [exact.place[member] for member in members]
            labels[indices] = family_id
            adjacency = cosines[np.ix_(indices, indices)] >= 0.95 - TOLERANCE
            assert np.linalg.matrix_power(adjacency, size).all()

        texts = np.array(
            [entry["clean_text"] for entry in exact.entries.values()], dtype=object
        )
        same_family = labels[:, None] == labels
        same_text = texts[:, None] == texts
        assert same_family[same_text].all()
        assert same_family[(cosines >= 0.95) & ~same_text].mean() >= 0.97


def test_suggestions_come_from_each_users_own_country(spark, data_dir):
    suggestions_df = demand.cohort_product_suggestions(spark, data_dir)
    expected_sql = f"""
    SELECT user_id, country, term, count(*) AS n_searches
    FROM ({COHORT_TERMS}) JOIN countries USING (country)
    WHERE term IN (SELECT term FROM ({SEARCH_VECTORS}) WHERE {IS_NONZERO})
      AND country_id IN (SELECT country_id FROM ({index_entries_where("true")}))
    GROUP BY ALL
    """
    assert_matches_sql(
        suggestions_df.select(suggestions_df.columns[:4]), data_dir, expected_sql
    )

    vectors = load_term_vectors(data_dir)
    ids = {
        row["country"]: row["country_id"]
        for row in sql_rows(data_dir, "FROM countries")
    }
    matches = suggestions_df.drop("user_id", "n_searches").distinct().collect()
    assert len({(row.country, row.term) for row in matches}) == len(matches)
    exact_indexes = {
        c: BruteForceIndex(data_dir, ids[c]) for c in {r.country for r in matches}
    }
    hits = 0
    for country, term, product_id, name, cosine in matches:
        assert name == exact_indexes[country].entries[product_id]["product_name"]
        hits += exact_indexes[country].count_hits(
            vectors[term], [(product_id, cosine)], 1
        )
    assert hits / len(matches) >= 0.9


def test_topic_clusters_are_non_empty_and_converged(spark, data_dir):
    topics_df = demand.cohort_search_topics(spark, data_dir)
    expected_sql = f"""
    SELECT term, count(*) AS n_searches FROM ({COHORT_TERMS})
    WHERE term IN (SELECT term FROM ({SEARCH_VECTORS}) WHERE {IS_NONZERO}) GROUP BY ALL
    """
    assert_matches_sql(topics_df.select("term", "n_searches"), data_dir, expected_sql)

    rows = topics_df.collect()
    vectors = load_term_vectors(data_dir)
    points = to_normalized_matrix(vectors[row.term] for row in rows)
    labels = np.array([row.topic for row in rows])
    direction_ids = np.unique(points.round(9), axis=0, return_inverse=True)[1]
    assert set(labels) == set(range(min(20, direction_ids.max() + 1)))
    assert len(set(zip(direction_ids, labels))) == direction_ids.max() + 1

    cosines = (
        points
        @ to_normalized_matrix(
            points[labels == t].mean(axis=0) for t in np.unique(labels)
        ).T
    )
    assigned_cosines = cosines[np.arange(len(rows)), labels]
    assert np.allclose(assigned_cosines, [row.cosine for row in rows])
    assert np.mean(cosines.max(axis=1) - assigned_cosines <= 0.02) >= 0.99


class TestUpserts:
    @pytest.fixture
    def model(self, spark):
        vectors = [
            ("pan", [1.0, 0.0, 0.0]),
            ("vino", [0.0, 1.0, 0.0]),
            ("sal", [0.0, 0.0, 1.0]),
        ]
        return WordModel(
            spark.createDataFrame(vectors, "word string, vector array<float>")
        )

    @staticmethod
    def listings(spark, day, names, country_id=1):
        shared = {"country_id": country_id, "loaded_at": datetime(2022, 9, day)}
        rows = [
            shared | {"product_id": key, "product_name": name}
            for key, name in names.items()
        ]
        return spark.createDataFrame(make_arrow_table("products", rows))

    @staticmethod
    def lookup(spark, product_index, term, country_id=1):
        query_df = spark.createDataFrame(
            [(country_id, term)], "country_id long, term string"
        )
        result_df = product_index.search_texts(query_df, "term", 10)
        return {row.product_id: round(row.cosine) for row in result_df.collect()}

    def test_lookups_exclude_replaced_and_removed_names(self, spark, tmp_path, model):
        initial_df = self.listings(
            spark, 2, {"1": "pan", "2": "pan", "3": "sal", "SKU-4": "pan"}
        )
        ProductIndex.build(str(tmp_path), initial_df, model)
        updates_df = self.listings(
            spark, 3, {"01": "vino", "2": None, "5": "pan", "SKU-4": "pan"}
        )
        stale_df = self.listings(spark, 1, {"2": "pan", "3": "pan"})
        for batch_df in (updates_df, updates_df, stale_df):
            ProductIndex.open(str(tmp_path), model).upsert(batch_df)

        stored_index = ProductIndex.open(str(tmp_path), model)
        assert self.lookup(spark, stored_index, "pan") == {5: 1, 1: 0, 3: 0}
        assert collect_sorted(
            stored_index.set_aside().select("product_id", "reason")
        ) == [
            ("2", "zero_vector"),
            ("SKU-4", "unusable_id"),
            ("SKU-4", "unusable_id"),
        ]
        query_df = spark.createDataFrame([(1, 3)], "country_id long, product_id long")
        assert collect_sorted(
            stored_index.similar(1, query_df).select("product_id", "similar_id")
        ) == [(3, 3)]

    def test_upsert_creates_cells_for_empty_index_and_new_country(
        self, spark, tmp_path, model
    ):
        stored_index = ProductIndex.build(
            str(tmp_path), self.listings(spark, 1, {}), model
        )
        assert self.lookup(spark, stored_index, "pan") == {}
        stored_index.upsert(self.listings(spark, 2, {"1": "pan"}))
        stored_index.upsert(
            self.listings(spark, 2, {"1": "sal", "2": "pan"}, country_id=2)
        )
        assert self.lookup(spark, stored_index, "pan") == {1: 1}
        assert self.lookup(spark, stored_index, "pan", country_id=2) == {2: 1, 1: 0}

    def test_search_deduplicates_identical_vectors(self, spark, tmp_path, model):
        codes = ["".join(letters) for letters in itertools.product("wxyz", repeat=3)]
        names = {
            str(n): f"{code} {['pan sal', 'sal pan'][n % 2]}"
            for n, code in enumerate(codes)
        }
        stored_index = ProductIndex.build(
            str(tmp_path), self.listings(spark, 1, names), model
        )
        assert (
            stored_index.entries().select("cell", "vector_hash").distinct().count() == 1
        )
        pairs_df = stored_index.similar(3).select("product_id", "similar_id")
        assert sorted(collect_sorted(pairs_df)) == list(
            itertools.product(range(len(codes)), range(3))
        )

    def test_open_returns_none_for_different_model(self, spark, tmp_path, model):
        ProductIndex.build(str(tmp_path), self.listings(spark, 1, {"1": "pan"}), model)
        assert (
            ProductIndex.open(str(tmp_path), WordModel(model.vectors.limit(2))) is None
        )

    @pytest.mark.parametrize("table", ["listings", "cells"])
    def test_interrupted_upsert_keeps_index_valid(
        self, spark, tmp_path, model, monkeypatch, table
    ):
        stored_index = ProductIndex.build(
            str(tmp_path), self.listings(spark, 1, {"1": "pan"}), model
        )
        with stopping_at(monkeypatch, table, once_published=False):
            stored_index.upsert(self.listings(spark, 2, {"2": "pan"}, country_id=2))
        stored_index = ProductIndex.open(str(tmp_path), model)
        assert self.lookup(spark, stored_index, "pan") == {1: 1}
        assert self.lookup(spark, stored_index, "pan", 2) == (
            {2: 1} if table == "cells" else {}
        )


class TestGrowth:
    """Test scaling on a synthetic catalog whose names are pairs of words with random vectors."""

    WORDS = ["".join(letters) for letters in itertools.product("abcde", repeat=3)]
    NAMES = [" ".join(pair) for pair in itertools.combinations(WORDS, 2)]

    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark):
        vectors = np.random.default_rng(0).normal(size=(len(cls.WORDS), 16)).tolist()
        rows = list(zip(cls.WORDS, vectors))
        return WordModel(
            spark.createDataFrame(rows, "word string, vector array<float>")
        )

    @classmethod
    def products(cls, spark, start, end, country_id=1):
        indices = np.random.default_rng(1).permutation(len(cls.NAMES))[start:end]
        return TestUpserts.listings(
            spark, 1, {str(i): cls.NAMES[i] for i in indices}, country_id
        )

    @pytest.fixture(scope="class")
    @classmethod
    def fresh(cls, spark, model, tmp_path_factory):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("aislewise.sources.tables.CLUSTERED_GROUP_BYTES", 16 << 10)
            path = str(tmp_path_factory.mktemp("fresh"))
            return ProductIndex.build(path, cls.products(spark, 0, 6000), model)

    @staticmethod
    def pairs_scored(stored_index):
        """Count the candidate pairs that querying every product in country 1 would score."""
        cells = stored_index.cells().filter("country_id = 1").collect()
        products = stored_index.entries().filter("country_id = 1").collect()
        queries = to_normalized_matrix(row.vector for row in products)
        probed = np.argsort(
            -queries @ to_normalized_matrix(cell.vector for cell in cells).T
        )[:, :6]
        return np.array([cell.n_products for cell in cells])[probed].sum()

    def test_search_cost_after_100x_growth_is_comparable_to_fresh_index(
        self, spark, model, fresh, tmp_path
    ):
        grown_index = ProductIndex.build(
            str(tmp_path), self.products(spark, 0, 60), model
        )
        for start, end in itertools.pairwise([60, 300, 1500]):
            grown_index.upsert(self.products(spark, start, end))
        grown_index.upsert(
            self.products(spark, 1500, 6000).union(self.products(spark, 0, 6000, 2))
        )
        assert self.pairs_scored(grown_index) <= 2 * self.pairs_scored(fresh)
        assert grown_index.cells().filter("country_id = 2").count() >= 0.7 * 6000**0.5
        sizes_df = grown_index.entries().groupBy("cell").count()
        assert collect_sorted(
            grown_index.cells().select("cell", "n_products")
        ) == collect_sorted(sizes_df)

    def test_lookup_scans_only_probed_cells_without_counting_rows(self, spark, fresh):
        query_df = spark.createDataFrame(
            [(1, "abc eda")], "country_id long, term string"
        )
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            (n_scanned,) = count_scanned_rows(
                fresh.search_texts(query_df, "term", 1, n_probes=2), "/listings/"
            )
        assert 0 < n_scanned < 0.15 * 6000

    def test_join_on_probed_cells_matches_filter(self, fresh, monkeypatch):
        query_df = fresh.entries().filter("product_id < 200")
        filtered_rows = collect_sorted(fresh.similar(3, query_df).drop("cosine"))
        monkeypatch.setattr("aislewise.models.product_index.MAX_FILTERED_CELLS", 1)
        assert (
            collect_sorted(fresh.similar(3, query_df).drop("cosine")) == filtered_rows
        )

    def test_probe_count_scales_with_cell_count(
        self, spark, model, tmp_path, monkeypatch
    ):
        products_df = self.products(spark, 0, 3000)
        ProductIndex.build(
            str(tmp_path), products_df, model, IndexSettings(density=7.0)
        )
        stored_index = ProductIndex.open(str(tmp_path), model)
        assert 256 <= stored_index.cells().count() < 512
        read_spy = Mock(wraps=stored_index._entries_in)
        monkeypatch.setattr(stored_index, "_entries_in", read_spy)
        query_df = spark.createDataFrame(
            [(1, "abc eda")], "country_id long, term string"
        )
        stored_index.search_texts(query_df, "term", 1)
        assert read_spy.call_args.args[0].count() == 8

    def test_settings_are_applied_and_persisted(self, spark, model, tmp_path):
        custom_settings = IndexSettings(density=4.0, n_probes=2)
        ProductIndex.build(
            str(tmp_path), self.products(spark, 0, 900), model, custom_settings
        )
        stored_index = ProductIndex.open(str(tmp_path), model)
        assert (
            stored_index.settings == custom_settings
            and stored_index.cells().count() > 90
        )
