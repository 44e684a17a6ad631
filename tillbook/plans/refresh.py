"""Resumable pipeline that loads a raw delivery and writes the report and cohort export."""

import logging

from pyspark.sql import SparkSession

from tillbook.plans.exports import write_cohort_clv
from tillbook.plans.report import write_report
from tillbook.plans.screening import load_with_quarantine
from tillbook.schema import Tables
from tillbook.sources import files
from tillbook.sources.store import Load, Store

log = logging.getLogger(__name__)


def refresh(
    spark: SparkSession, delivery: Tables, store_dir: str, out_dir: str, run_id: str
) -> Load:
    """Load the delivery, write the report, and export the cohort lifetime values, in that order.

    A failed stage aborts the run. Rerunning with the same `run_id` resumes from that stage, because the store
    tracks completed loads and each later stage writes a completion marker to `out_dir`.
    """
    load = load_with_quarantine(delivery, Store(spark, store_dir), run_id)
    for stage, write in (("report", write_report), ("cohort_clv", write_cohort_clv)):
        marker_path = f"{out_dir}/_finished/{run_id}/{stage}"
        if files.exists(spark, marker_path):
            log.info("stage %s of run %s is already finished", stage, run_id)
        else:
            write(load.contents(), out_dir)
            files.write_text(spark, marker_path, "")
    return load
