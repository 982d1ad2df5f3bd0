import pytest

from orderloom.llm.blocks import BLOCK_BYTES_SETTING, SHARD_RECORDS_SETTING
from orderloom.llm.vocabulary import Vocabulary
from orderloom.session import settings
from tests.helpers import CLUSTER_LIKE_CONF


@pytest.fixture
def many_blocks(spark):
    """Make a small corpus exercise the large-corpus code paths: many blocks and shards, and hot keys."""
    size_conf = {BLOCK_BYTES_SETTING: "4000", SHARD_RECORDS_SETTING: "3000"}
    with settings(
        spark, CLUSTER_LIKE_CONF | size_conf | {"spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
