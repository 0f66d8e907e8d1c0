"""Where a session keeps built tables."""

from types import SimpleNamespace

import pytest

from natalis.session import warehouse_dir


class _Session(SimpleNamespace):
    __hash__ = object.__hash__


def _session(spark, folder, master, tasks, written):
    """A session of another master whose executors' files arrive as ``written`` files."""
    return _Session(
        conf={"spark.sql.warehouse.dir": f"file:{folder}/spark-warehouse"}, read=spark.read,
        sparkContext=SimpleNamespace(master=master, defaultParallelism=tasks),
        range=lambda *_: spark.range(0, tasks, 1, written))


@pytest.mark.parametrize("master", ["local[4]", "local-cluster[3,4,10240]", "spark://host:7077"])
def test_clusters_that_share_the_default_warehouse_use_it(spark, tmp_path, master):
    session = _session(spark, tmp_path, master, 2, 2)
    assert warehouse_dir(session) == f"file:{tmp_path}/spark-warehouse"


def test_default_warehouse_that_executors_do_not_share_is_refused(spark, tmp_path):
    session = _session(spark, tmp_path, "spark://host:7077", 2, 1)
    with pytest.raises(RuntimeError, match="all executors share"):
        warehouse_dir(session)
