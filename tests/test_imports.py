"""Modules import without a running Spark session, and the single-pass writer splits correctly."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from shoplens.plans import ingest
from shoplens.sources.lines import parse_behavior
from shoplens.sources.tables import read_table
from tests.conftest import data_dir

MODULES = [
    "shoplens.session", "shoplens.sources.lines", "shoplens.sources.partitioned",
    "shoplens.functions.fields", "shoplens.functions.reports", "shoplens.operators.windows",
    "shoplens.operators.lateness", "shoplens.operators.patterns", "shoplens.operators.reconcile",
    "shoplens.operators.sketches", "shoplens.plans.ingest", "shoplens.plans.items",
    "shoplens.plans.urls", "shoplens.plans.logins", "shoplens.plans.orders",
    "shoplens.plans.payments", "shoplens.plans.merges", "shoplens.plans.connectors",
    "shoplens.operators.runs", "shoplens.plans.visits", "shoplens.plans.funnel", "shoplens.plans.settlement",
    "shoplens.streaming.sources", "shoplens.streaming.sinks", "shoplens.streaming.windows",
    "shoplens.streaming.ingest", "shoplens.streaming.keyed", "shoplens.streaming.patterns",
    "shoplens.streaming.reconcile", "shoplens.streaming.event_time", "shoplens.streaming.pairs",
    "shoplens.streaming.compaction", "shoplens.plans.customers", "shoplens.plans.relations",
    "shoplens.operators.components",
]


def test_modules_import_without_a_session():
    code = "import importlib\nfor m in %r:\n    importlib.import_module(m)\n" % MODULES
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root)


def test_write_parsed_splits_one_pass(spark):
    folder = data_dir("odd")
    lines = read_table(spark, folder, "behavior_log").select("seq", "value")
    out = os.path.join(tempfile.mkdtemp(), "behavior")
    paths = ingest.write_parsed(parse_behavior(lines), out)
    events = spark.read.parquet(paths["events"]).select("seq")
    rejects = spark.read.parquet(paths["rejects"]).select("seq", "value", "reason")
    assert events.count() == ingest.ingest_behavior_lines(spark, folder).count()
    assert sorted(tuple(r) for r in rejects.collect()) == sorted(
        tuple(r) for r in ingest.quarantine_behavior_lines(spark, folder).collect())
    assert events.join(rejects, "seq").count() == 0
    assert events.count() + rejects.count() == lines.count()
    assert rejects.where(F.col("reason").isNull()).count() == 0
