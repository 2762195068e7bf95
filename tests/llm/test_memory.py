"""Test that completed steps trigger JVM garbage collection on the driver."""

import time

import pytest

from storepulse.llm import linking, toxicity
from tests.llm.corpus import documents, generate_text
from tests.support import create_df


@pytest.fixture
def garbage(spark):
    """Return a weak reference to an unreachable old-generation JVM object, which minor GCs will not collect."""
    jvm = spark._jvm
    referent = jvm.java.lang.Object()
    weak_ref = jvm.java.lang.ref.WeakReference(referent)
    jvm.System.gc()
    del referent
    # Py4J releases object references once per second.
    time.sleep(3)
    return weak_ref


def test_materializing_deduplication_step_triggers_gc(spark, garbage):
    with linking.workspace(spark) as workspace:
        assert workspace.keep(spark.range(10)).count() == 10
        assert garbage.get() is None


def test_training_triggers_gc(spark, garbage):
    labels_df = create_df(spark, "doc_id BIGINT, toxic INT", [(1, 0), (2, 1)])
    toxicity.train(
        documents(spark, [(1, generate_text(1, 20)), (2, generate_text(2, 20))]),
        labels_df,
    )
    assert garbage.get() is None
