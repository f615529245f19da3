"""Tests for file pruning and lookup results on clustered datasets."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, md5, when

from eventlake.plans import ingest
from eventlake.plans.common_sql import CURATED_HISTORY
from eventlake.scratch import materialize
from eventlake.storage.clustering import ClusteredDataset
from tests.comparing import query, collect_rows


def test_lookup_by_either_id_scans_small_fraction_of_rows(spark, data_root):
    sample_dir = data_root / "sf0.01"
    columns = "event_id, repository_id, user_id"
    result = ingest.cluster_events_for_lookups(spark, str(sample_dir))
    expected = query(sample_dir, f"SELECT {columns} FROM {CURATED_HISTORY}")
    assert collect_rows(result.drop("file_no")) == collect_rows(expected)
    pdf = result.toPandas()
    assert pdf["file_no"].nunique() <= 64
    for column in ingest.LOOKUP_COLUMNS:
        file_min, file_max, row_counts = (
            pdf.groupby("file_no")[column].agg(["min", "max", "size"]).to_numpy().T
        )
        ids = pdf[column].dropna().unique()[:, None]
        assert np.mean(
            ((file_min <= ids) & (ids <= file_max)) @ row_counts
        ) < 0.2 * len(pdf)


def test_skewed_key_is_spread_across_files_and_lookups_prune_by_range(spark, tmp_path):
    number_col = when(col("id") % 3 > 0, col("id")).otherwise(500)
    name_col = when(number_col % 7 > 0, md5(number_col.cast("string")))
    df = materialize(
        spark.range(12_000).select(name_col.alias("name"), number_col.alias("number"))
    )
    dataset = ClusteredDataset(spark, str(tmp_path / "clustered"))
    dataset.write(df, ["name", "number"])
    rows_per_file = dataset.read().groupBy(input_file_name()).count()
    assert rows_per_file.agg(F.max("count")).first()[0] < 2 * 12_000 / 64
    assert dataset.lookup("number", 500).count() == 4_001
    ((name, _),) = collect_rows(by_number := dataset.lookup("number", 11))
    assert collect_rows(by_name := dataset.lookup("name", name)) == [(name, 11)]
    assert max(len(by_number.inputFiles()), len(by_name.inputFiles())) <= 12
    assert dataset.lookup("number", -1).inputFiles() == []
    with pytest.raises(ValueError, match="not laid out"):
        dataset.lookup("other", 1)
