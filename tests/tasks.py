"""How many Spark tasks a piece of work takes."""

from __future__ import annotations


def counted_tasks(spark, name: str, run) -> tuple[object, int]:
    """What ``run`` returns and how many Spark tasks its jobs were dealt into."""
    context = spark.sparkContext
    context.setJobGroup(name, name)
    try:
        found = run()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup(name) for s in tracker.getJobInfo(j).stageIds}
    return found, sum(i.numTasks for i in map(tracker.getStageInfo, stages) if i)
