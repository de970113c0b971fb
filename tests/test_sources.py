"""Raw poll files: CSV with raw-file headers reads back to the typed table."""

import pytest
from pyspark.sql import functions as F

from compare import data_root
from pollwise.sources import schemas, store, tables


def test_poll_csv_round_trip(spark, tmp_path):
    polls = tables.read_polls(spark, data_root("odd"))
    to_raw = {ours: theirs for theirs, ours in schemas.POLL_HEADER_ALIASES.items()}
    raw = polls.select(*[F.col(c).alias(to_raw.get(c, c)) for c in polls.columns])
    path = str(tmp_path / "polls csv")  # a folder name with a space, as raw poll folders have
    (raw.write.option("header", True).option("nullValue", "NA")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    loaded = tables.load_polls(spark, path, fmt="csv")
    assert loaded.columns == schemas.POLL_COLUMNS
    assert [f.dataType for f in loaded.schema.fields] == [f.dataType for f in schemas.POLLS.fields]
    assert loaded.exceptAll(polls).count() == 0
    assert polls.exceptAll(loaded).count() == 0


def test_parquet_with_raw_headers_is_renamed(spark, tmp_path):
    polls = tables.read_polls(spark, data_root("sf0.001"))
    to_raw = {ours: theirs for theirs, ours in schemas.POLL_HEADER_ALIASES.items()}
    raw = polls.select(*[F.col(c).alias(to_raw.get(c, c)) for c in polls.columns])
    path = str(tmp_path / "raw")
    raw.write.parquet(path)
    loaded = tables.load_polls(spark, path)
    assert loaded.columns == schemas.POLL_COLUMNS
    assert loaded.exceptAll(polls).count() == 0 and polls.exceptAll(loaded).count() == 0


def test_results_and_regions_from_csv(spark, tmp_path):
    """Made-up files: a unit coded NA, quoted names, shuffled columns, missing counts."""
    results, regions = tmp_path / "results.csv", tmp_path / "regions.csv"
    results.write_text("rep,year,state_po,total_votes,dem\n5,2020,NA,12,7\nNA,2016,B,,3\n1,2016,C,2,1\n")
    regions.write_text('Region,State,State Code,Division\nWest," Élan, ""Old"" ",NA,One\nEast,Bee,B,Two\n')
    got = tables.load_results_and_regions(spark, str(results), str(regions), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (2016, "B", "Bee", "East", "Two", 3, None, None), (2016, "C", None, None, None, 1, 1, 2),
        (2020, "NA", ' Élan, "Old" ', "West", "One", 7, 5, 12)]
    regions.write_text("Region,State,Division\nWest,Bee,One\n")
    with pytest.raises(ValueError, match="state"):
        tables.read_regions_csv(spark, str(regions))


def test_estimates_store_keeps_families_apart(spark, tmp_path):
    path, columns = str(tmp_path / "store"), "pollster string, year int, state string, mean double, variance double"
    units = spark.createDataFrame([(None, 2020, "A", 0.1, 0.2)], columns)
    houses = spark.createDataFrame([("P", 2020, "A", 0.3, 0.4), ("Q", 2016, "B", None, 0.5)], columns)
    store.save_estimates(spark, {"mu_matrix": units, "zeta": houses}, path, {"s": 1})
    assert store.load_estimates(spark, path).count() == 3
    store.save_family(spark, houses.where("pollster = 'Q'"), path, "zeta", {"s": 2})
    rows = {family: [tuple(r) for r in store.load_estimates(spark, path, family).collect()] for family in ("mu_matrix", "zeta")}
    assert rows == {"mu_matrix": [("mu_matrix", None, 2020, "A", 0.1, 0.2)], "zeta": [("zeta", "Q", 2016, "B", None, 0.5)]}
    assert store.saved_params(spark, path) == {"mu_matrix": {"s": 1}, "zeta": {"s": 2}}
