import pyarrow.parquet as pq
import pytest

from pingtally.operators.joins import BROADCAST_BYTES_KEY


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(autouse=True)
def short_jobs(few_partitions) -> None:
    """Use few shuffle partitions, since every operator tested here runs many small stages."""


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable broadcast joins to exercise the join strategy used for large inputs."""
    configure(BROADCAST_BYTES_KEY, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
