"""Tests for catalog jobs that have no reference SQL, and for persisted catalog outputs."""

import unicodedata
from collections import Counter

from aislewise.operators.transliteration import build_transliteration_table
from aislewise.plans import catalog
from aislewise.plans.catalog_sql import (
    DEFAULT_COUNTRY_NAMES,
    PRODUCT_CORPUS,
    UNITS_OF_MEASURE,
)
from aislewise.plans.steps.raw import table_profile, table_sample
from aislewise.sources.corpus import read_corpus
from aislewise.sources.tables import StoredTable
from tests.support import (
    assert_matches_sql,
    read_table,
    sql_rows,
    collect_sorted,
    write_tables,
)


def test_catalog_sample_returns_five_rows_from_default_country(spark, data_dir):
    population = sql_rows(
        data_dir, f"SELECT * EXCLUDE (country_id) {DEFAULT_COUNTRY_NAMES}"
    )
    sample = collect_sorted(catalog.catalog_sample(spark, data_dir))
    assert len(sample) == 5
    assert not Counter(sample) - Counter(tuple(row.values()) for row in population)


def test_raw_table_can_be_sampled_and_profiled(spark, awkward_dir):
    table = read_table(awkward_dir, "menu_searches")
    sample = table_sample(spark, awkward_dir, "menu_searches", n=7).collect()
    assert len(sample) == 7 and all(row.asDict() in table.to_pylist() for row in sample)
    profile = table_profile(spark, awkward_dir, "menu_searches").collect()
    assert {row.column_name: row.n_rows - row.n_non_null for row in profile} == {
        name: table[name].null_count for name in table.column_names
    }


def test_corpus_export_overwrites_previous_export(
    spark, small_dir, awkward_dir, tmp_path
):
    for folder in (small_dir, awkward_dir):
        catalog.product_corpus_export(spark, folder, store_dir=str(tmp_path))
    export_dir = tmp_path / "catalog/1/corpus"
    assert_matches_sql(read_corpus(spark, str(export_dir)), awkward_dir, PRODUCT_CORPUS)
    assert {part_file.parent for part_file in tmp_path.rglob("*.csv")} == {export_dir}


def test_extracted_units_are_persisted(spark, medium_dir, tmp_path):
    catalog.product_names_without_units(spark, medium_dir, store_dir=str(tmp_path))
    units = StoredTable(spark, tmp_path / "catalog/1/units").read()
    assert_matches_sql(units, medium_dir, UNITS_OF_MEASURE)
    assert {"ml", "kg", "g", "l"} <= {row.unit for row in units.collect()}


def test_non_latin_scripts_and_emoji_are_transliterated_to_words(spark, tmp_path):
    # Synthetic product names in several scripts.
    expected = {
        "Leche молоко": ("leche moloko", 1),
        "Té抹茶": ("te mo cha", 2),
        "Γιαούρτι": ("giaourti", 1),
        "まっちゃ しょうゆ ラーメン": ("matcha shouyu ramen", 3),
        "दूध": ("dudha", 1),
        "mate🇦🇷": ("mate argentina", 1),
        "ab, " * 40: (" ".join(["ab"] * 40), 0),
        "김치 すし": ("gimchi sushi", 2),
        "promo🍕": ("promo slice of pizza", 3),
        "Piña ﬁna™ 2 kg": ("pina fina kg", 0),
        "": ("", 0),
    }
    products = [{"product_name": name} for name in [*expected, "", None]]
    folder = write_tables(tmp_path, products=products)
    rows = catalog.name_transliteration(spark, folder).collect()
    actual = {
        row.raw_text: (" ".join(row.clean_text.split()), row.n_words_gained)
        for row in rows
    }
    assert actual == expected
    assert sum(row.n_rows for row in rows) == len(expected) + 1


def test_all_text_is_transliterated_to_ascii(spark, data_dir):
    rows = catalog.name_transliteration(spark, data_dir).collect()
    assert all(row.ascii_text.isascii() for row in rows)
    assert all(row.ascii_text == row.raw_text for row in rows if row.raw_text.isascii())
    for name, column in catalog.TEXT_COLUMNS.items():
        counts = Counter(read_table(data_dir, name)[column].drop_null().to_pylist())
        assert {
            row.raw_text: row.n_rows for row in rows if row.source_table == name
        } == counts


def test_every_assigned_character_has_an_ascii_transliteration(spark):
    characters = [chr(code_point) for code_point in range(0x80, 0x20000)]
    characters = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    table = build_transliteration_table(spark, characters)
    assert "".join(table[character] for character in characters).isascii()
