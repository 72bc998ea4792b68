import duckdb
import pytest

from tests.llm.corpora import sort_rows
from wardflow.llm import jobs, plain_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.repeated_passages, plain_sql.REPEATED_PASSAGES),
        (jobs.near_duplicates, plain_sql.NEAR_DUPLICATES),
        (jobs.nearest_embeddings, plain_sql.NEAREST_EMBEDDINGS),
        (jobs.benchmark_contamination, plain_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    sf_dir = str(data_dir / "sf0.001")
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sf_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        result = job(spark, sf_dir)
        assert result.columns == expected.columns
        assert sort_rows(result) == sort_rows(expected.fetchall())
