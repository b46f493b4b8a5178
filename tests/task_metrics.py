"""Collect Spark task metrics for a block of code."""

from collections import Counter
from contextlib import contextmanager


@contextmanager
def task_metrics(spark):
    """Yield a counter populated on exit with shuffle rows and bytes, output rows and peak execution memory."""
    jvm_context = spark.sparkContext._jsc.sc()
    totals = Counter()

    def list_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return jvm_context.statusStore().stageList(
            None, False, False, empty_quantiles, None
        )

    spark.range(1).count()
    baseline_stage_id = list_stages().head().stageId()
    yield totals
    stages_desc = list_stages().iterator()
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() > baseline_stage_id
    ):
        totals.update(
            shuffled=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
            written=stage.outputRecords(),
            memory=stage.peakExecutionMemory(),
        )
