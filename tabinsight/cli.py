"""Run a job or a query on the tables in an input folder and write its results to an output folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tabinsight.ml.training import MAX_TREE_ROWS
from tabinsight.plans.efficiency import jobs as efficiency
from tabinsight.plans.perfume import jobs as perfume
from tabinsight.plans.perfume.extraction import LAYOUTS
from tabinsight.plans.purchase import jobs as purchase
from tabinsight.plans.purchase.models import DEFAULT_LEARNERS
from tabinsight.plans.salary import jobs as salary
from tabinsight.plans.sessions import jobs as sessions
from tabinsight.queries import QUERIES
from tabinsight.runtime import scratch_space
from tabinsight.session import build_session
from tabinsight.sources import inference
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.tables import read_table, read_uploads, table_path
from tabinsight.streaming import jobs as streaming
from tabinsight.streaming.arrivals import read_parquet_stream


@dataclass(frozen=True)
class Job:
    """A CLI job. ``run`` takes the input tables (or the input path if there are none), an output folder and options."""

    run: Callable[..., DataFrame]
    tables: Sequence[str] = ()
    options: Mapping[str, dict] = field(default_factory=dict)
    streamed: bool = False


_LAYOUT_OPTIONS = {
    "--layout": {"required": True, "choices": list(LAYOUTS), "help": "the retailer"}
}
_TREE_ROWS_OPTIONS = {
    "--tree-rows": {
        "type": int,
        "help": f"the most rows that a tree or forest is grown on (default {MAX_TREE_ROWS:,})",
    },
}
_TRAINING_OPTIONS = {
    "--chosen": {
        "choices": list(DEFAULT_LEARNERS),
        "help": "the model whose confusion matrix is written",
    },
    **_TREE_ROWS_OPTIONS,
}
_PARSING_OPTIONS = {
    "--missing": {
        "action": "append",
        "metavar": "TEXT",
        "help": "a text that stands for no value; may be repeated",
    },
    "--max-misfits": {
        "type": float,
        "metavar": "SHARE",
        "help": "the share of a column that may miss its type",
    },
}
_VOCABULARY_OPTIONS = {
    "--vocabulary-path": {
        "help": "the table 'vocabulary' of an earlier run, to use instead of a new one"
    }
}
_PRICE_MODEL_OPTIONS = {
    "--model-folder": {
        "required": True,
        "help": "the output folder of 'perfume-prices'",
    }
}
_SAVED_MODEL_OPTIONS = {
    "--model-folder": {
        "required": True,
        "help": "the folder 'models' of an earlier training run",
    },
    "--model": {
        "dest": "name",
        "choices": list(DEFAULT_LEARNERS),
        "help": "which of its models to use",
    },
}

JOBS = {
    "ingest-workbooks": Job(sessions.ingest_workbooks, ["session_workbooks"]),
    "session-report": Job(sessions.write_session_report, ["session_workbooks"]),
    "design-efficiency": Job(efficiency.assess_design, ["shop_sessions"]),
    "train-purchase-models": Job(
        purchase.train_and_compare, ["shop_sessions"], _TRAINING_OPTIONS
    ),
    "retrain-purchase-forest": Job(
        purchase.retrain_forest, ["shop_sessions"], _TREE_ROWS_OPTIONS
    ),
    "encode-sparse-sessions": Job(
        purchase.encode_sparse, ["shop_sessions"], _VOCABULARY_OPTIONS
    ),
    "score-visits": Job(purchase.score_visits, ["new_visits"], _SAVED_MODEL_OPTIONS),
    "ingest-salaries": Job(salary.ingest_salary_files, ["salary_uploads"]),
    "salary-report": Job(salary.write_salary_report, ["salary_uploads"]),
    "load-salary-csv": Job(salary.load_salary_csv),
    "salary-csv-report": Job(salary.write_salary_csv_report),
    "infer-csv-files": Job(
        inference.load_inferred_uploads, ["salary_uploads"], _PARSING_OPTIONS
    ),
    "infer-large-csv": Job(inference.load_inferred_file, options=_PARSING_OPTIONS),
    "export-products": Job(perfume.export_products, ["product_pages"], _LAYOUT_OPTIONS),
    "export-crawl-list": Job(
        perfume.export_crawl_list, ["crawl_list", "product_pages"]
    ),
    "annotate-allergens": Job(
        perfume.write_annotated_catalogue, ["product_pages", "allergen_terms"]
    ),
    "perfume-prices": Job(perfume.predict_prices, ["product_pages", "allergen_terms"]),
    "score-perfume-prices": Job(
        perfume.score_prices, ["seller_pages"], _PRICE_MODEL_OPTIONS
    ),
    "integrate-perfumes": Job(
        perfume.integrate_perfumes, ["product_pages", "seller_pages", "allergen_terms"]
    ),
    "stream-months": Job(
        streaming.update_monthly_summary, ["shop_sessions"], streamed=True
    ),
    "stream-days": Job(
        streaming.update_daily_efficiency, ["shop_sessions"], streamed=True
    ),
    "stream-profile": Job(
        streaming.update_session_profile, ["shop_sessions"], streamed=True
    ),
    "stream-scores": Job(
        streaming.score_arriving_visits,
        ["new_visits"],
        _SAVED_MODEL_OPTIONS,
        streamed=True,
    ),
    "stream-workbooks": Job(
        streaming.update_workbook_sessions, ["session_workbooks"], streamed=True
    ),
    "stream-catalogue": Job(
        streaming.update_catalogue, ["product_pages"], streamed=True
    ),
}

_UPLOAD_PATTERNS = {"session_workbooks": "*.xlsx", "salary_uploads": "*.csv"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    options = vars(_build_parser().parse_args(argv))
    command, input_path, output_path = (
        options.pop(name) for name in ("command", "input", "output")
    )
    job = JOBS.get(command)
    spark = build_session(f"tabinsight {command}")
    output = OutputFolder(spark, output_path)
    with scratch_space(spark):
        if job is None:
            output.write_table(command, QUERIES[command](spark, input_path))
        else:
            raw_files = options.pop("files", False)
            inputs = [
                _read(spark, input_path, table, job.streamed, raw_files)
                for table in job.tables
            ] or [input_path]
            job.run(*inputs, output, **options)


def _read(
    spark: SparkSession,
    input_path: str,
    table: str,
    is_streaming: bool,
    raw_files: bool,
) -> DataFrame:
    if is_streaming:
        return read_parquet_stream(spark, table_path(input_path, table), table)
    return (
        read_uploads(spark, input_path, _UPLOAD_PATTERNS[table])
        if raw_files
        else read_table(spark, input_path, table)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabinsight", description=__doc__)
    subparsers = parser.add_subparsers(
        dest="command", required=True, metavar="JOB-OR-QUERY"
    )

    def add_command(name: str, function: Callable) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function).replace("``", "'")
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder that holds the tables, or a job's one file",
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        return subparser

    for name, job in JOBS.items():
        subparser = add_command(name, job.run)
        for flag, settings in job.options.items():
            subparser.add_argument(flag, **settings)
        if _UPLOAD_PATTERNS.keys() & job.tables and not job.streamed:
            subparser.add_argument(
                "--files",
                action="store_true",
                help="the input folder holds the files themselves",
            )
    for name, query in QUERIES.items():
        add_command(name, query)
    return parser
