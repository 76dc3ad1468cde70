"""Helper for counting the Spark jobs triggered by an action."""

import uuid


def run_and_count_jobs(spark, action):
    """Run the action and return its result and the number of jobs submitted by it and its threads."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
