"""Command-line interface to run batch jobs, query results, ingest deliveries and run streams."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardlink.jobs import JOBS, create_views, run_job, takes
from wardlink.plans.storage import exchange
from wardlink.plans.storage.comparing import compare_deliveries
from wardlink.plans.storage.loading import (
    ingest_admission_files,
    load_admission_delivery,
)
from wardlink.plans.storage.refresh import refresh_cohort, read_cohort
from wardlink.plans.storage.release import deidentified_cohort_release
from wardlink.plans.storage.stay_store import (
    icu_stay_store,
    merge_stay_delivery,
    with_stored_stays,
)
from wardlink.plans.storage.views import with_published_numbering
from wardlink.session import build_session, create_small_dataframe
from wardlink.sources.delimited import write_delimited
from wardlink.sources.fixed_width import write_fixed_width
from wardlink.sources.schemas import REGISTER_TABLES
from wardlink.sources.store import TableStore
from wardlink.streaming.catalogue import STREAMS, start_stream
from wardlink.streaming.horizon import TODAY
from wardlink.study import NEURO_STUDY, Study

# Options of `run` that only some jobs accept.
_JOB_OPTIONS = ("target", "release", "protocol", "patients")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected command."""
    parser = _build_parser()
    chosen = parser.parse_args(argv)
    if chosen.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
        }
        print(
            "".join(f"{name}\n    {summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return
    if chosen.command == "run":
        for option in _JOB_OPTIONS:
            if getattr(chosen, option) and not takes(chosen.job, option):
                parser.error(f"{chosen.job} takes no --{option}")
        if takes(chosen.job, "target") and not chosen.target:
            parser.error(f"{chosen.job} needs --target")
    if chosen.command == "follow":
        if STREAMS[chosen.stream].static and not chosen.source:
            parser.error(f"{chosen.stream} needs --source")
        if chosen.horizon and not STREAMS[chosen.stream].takes("horizon"):
            parser.error(f"{chosen.stream} takes no --horizon")

    result_df = chosen.action(build_session(chosen.local_cores), chosen)
    if chosen.output is None:
        result_df.show(truncate=False)
    elif chosen.format == "csv":
        write_delimited(result_df, chosen.output)
    elif chosen.format == "fixed-width":
        write_fixed_width(result_df, chosen.output)
    else:
        result_df.write.parquet(chosen.output)


def _run_command(spark: SparkSession, chosen: Namespace) -> DataFrame:
    options = {
        name: getattr(chosen, name) for name in _JOB_OPTIONS if getattr(chosen, name)
    }
    if chosen.patients:
        options["patients"] = spark.read.parquet(chosen.patients)
    source = chosen.source
    if chosen.stays:
        source = with_stored_stays(spark, source, chosen.stays)
    return run_job(spark, chosen.job, source, chosen.study, **options)


def _sql_command(spark: SparkSession, chosen: Namespace) -> DataFrame:
    source = chosen.source
    if chosen.published:
        source = with_published_numbering(spark, source, chosen.published)
    create_views(spark, chosen.view, source, chosen.study)
    return spark.sql(chosen.statement)


def _ingest_command(spark: SparkSession, chosen: Namespace) -> DataFrame:
    fixed_width = chosen.fixed_width
    stored_df = ingest_admission_files(
        spark, chosen.files, chosen.target, fixed_width=fixed_width
    )
    return stored_df.groupBy("admission_year").count().orderBy("admission_year")


def _append_command(spark: SparkSession, chosen: Namespace) -> DataFrame:
    new_cols = load_admission_delivery(
        TableStore(spark, chosen.target), chosen.files, chosen.name
    )
    return create_small_dataframe(
        spark, [(column,) for column in new_cols], "added_column string"
    )


def _compare_command(spark: SparkSession, chosen: Namespace) -> DataFrame:
    diff = compare_deliveries(spark, chosen.old, chosen.new, chosen.table)
    print(f"{diff.n_added} added, {diff.n_removed} removed, {diff.n_common} common")
    return diff.rows


def _export_command(spark: SparkSession, chosen: Namespace) -> DataFrame:
    exchange.export_patient_records(
        spark, chosen.source, chosen.files, chosen.compression
    )
    return spark.read.text(chosen.files).selectExpr("count(*) AS documents")


def _import_command(spark: SparkSession, chosen: Namespace) -> DataFrame:
    imported_df = exchange.import_patient_records(spark, chosen.files, chosen.target)
    print(
        f"{exchange.read_quarantined_documents(spark, chosen.target).count()} documents quarantined"
    )
    return imported_df


def _release_command(spark: SparkSession, chosen: Namespace) -> DataFrame:
    secret = Path(chosen.secret_file).read_bytes()
    df = deidentified_cohort_release(
        spark, chosen.source, secret, chosen.study, chosen.target
    )
    return df.groupBy("release_round").count().orderBy("release_round")


def _refresh_command(spark: SparkSession, chosen: Namespace) -> DataFrame:
    store = TableStore(spark, chosen.target)
    refresh_cohort(store, chosen.source, chosen.delivery, chosen.name, chosen.study)
    return read_cohort(store)


def _merge(spark: SparkSession, chosen: Namespace) -> DataFrame:
    merge_stay_delivery(spark, chosen.delivery, chosen.target, chosen.name)
    return icu_stay_store(spark, {}, chosen.target)


def _follow_command(spark: SparkSession, chosen: Namespace) -> DataFrame:
    options = {"every": chosen.every, "registers": chosen.source, "study": chosen.study}
    if chosen.horizon:
        options["horizon"] = chosen.horizon
    start_stream(
        spark, chosen.stream, chosen.inbox, chosen.target, **options
    ).awaitTermination()
    return STREAMS[chosen.stream].read(spark, chosen.target)


def _load_study(path: str) -> Study:
    try:
        return Study.from_file(path)
    except ValueError as exc:
        raise ArgumentTypeError(str(exc)) from exc


def _parse_horizon(text: str) -> str:
    try:
        return text if text == TODAY else date.fromisoformat(text).isoformat()
    except ValueError as exc:
        raise ArgumentTypeError(f"{text} is neither a date nor '{TODAY}'") from exc


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardlink", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the batch jobs and say what each returns")

    def add_command(
        name: str, action: Callable[..., DataFrame], help_text: str
    ) -> ArgumentParser:
        cmd = subparsers.add_parser(name, help=help_text, description=help_text)
        cmd.set_defaults(action=action)
        cmd.add_argument(
            "--study", type=_load_study, default=NEURO_STUDY, help="JSON protocol"
        )
        cmd.add_argument(
            "--output", help="new folder for the result; without it, show a preview"
        )
        cmd.add_argument(
            "--format", choices=["parquet", "csv", "fixed-width"], default="parquet"
        )
        cmd.add_argument(
            "--local-cores", type=int, help="run on this machine, not on a cluster"
        )
        return cmd

    source_help = "folder with the register tables"
    target_help = "folder for the stored tables"

    run = add_command("run", _run_command, "run one batch job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--source", required=True, help=source_help)
    run.add_argument("--target", help=f"{target_help}, for a job that stores some")
    run.add_argument(
        "--release", help="name under which study_tables_publish records its tables"
    )
    run.add_argument(
        "--stays", help="target of icu_stay_store, to read the six tables from"
    )
    run.add_argument(
        "--protocol", help="JSON protocol, for the two jobs that are named own_*"
    )
    run.add_argument(
        "--patients", help="Parquet table of the lopnr that patient_erasure erases"
    )

    sql = add_command("sql", _sql_command, "query the results of batch jobs")
    sql.add_argument("statement", help="a Spark SQL query")
    sql.add_argument("--source", required=True, help=source_help)
    sql.add_argument(
        "--published", help=f"{target_help}, whose numbered admissions replace par"
    )
    sql.add_argument(
        "--view",
        action="append",
        required=True,
        choices=JOBS,
        metavar="JOB",
        help="a job it reads",
    )

    append = add_command(
        "append",
        _append_command,
        "add a Parquet delivery of admissions to a stored table",
    )
    append.add_argument("name", help="name of the delivery; each is added once")
    append.add_argument(
        "files", help="folder with its files, which may have further columns"
    )
    append.add_argument("--target", required=True, help=target_help)

    release = add_command(
        "release", _release_command, "store the cohort under pseudonyms, and their key"
    )
    release.add_argument("--source", required=True, help=source_help)
    release.add_argument(
        "--secret-file", required=True, help="at least 16 random bytes"
    )
    release.add_argument("--target", required=True, help=target_help)

    ingest = add_command(
        "ingest", _ingest_command, "store admission text files as a typed table"
    )
    ingest.add_argument("files", help="folder with the text files")
    ingest.add_argument(
        "--fixed-width", action="store_true", help="the files are not delimited"
    )
    ingest.add_argument("--target", required=True, help=target_help)

    compare = add_command(
        "compare", _compare_command, "list the rows in which two full deliveries differ"
    )
    compare.add_argument(
        "old", help="folder with the Parquet files of the earlier delivery"
    )
    compare.add_argument("new", help="folder with those of the later one")
    compare.add_argument("--table", choices=REGISTER_TABLES, default="par")

    export = add_command(
        "export", _export_command, "write the registers as nested JSON patient records"
    )
    export.add_argument("files", help="new folder for the documents")
    export.add_argument("--source", required=True, help=source_help)
    export.add_argument(
        "--compression", default=exchange.COMPRESSION, help="a codec, or none"
    )

    import_ = add_command(
        "import",
        _import_command,
        "store JSON patient records, and quarantine broken ones",
    )
    import_.add_argument("files", help="folder with the documents")
    import_.add_argument("--target", required=True, help=target_help)

    refresh = add_command(
        "refresh", _refresh_command, "merge a delivery into the stored cohort"
    )
    refresh.add_argument("name", help="name of the delivery; each is merged once")
    refresh.add_argument("--delivery", required=True, help="folder with the new rows")
    refresh.add_argument(
        "--source", required=True, help=f"{source_help}, the new rows included"
    )
    refresh.add_argument("--target", required=True, help=target_help)

    merge = add_command(
        "merge", _merge, "merge new and changed stays into the store by stay"
    )
    merge.add_argument("name", help="name of the delivery; each is merged once")
    merge.add_argument("--delivery", required=True, help="folder with the six tables")
    merge.add_argument("--target", required=True, help="target of icu_stay_store")

    follow = add_command("follow", _follow_command, "start or resume a streaming job")
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--inbox", required=True, help="has a folder of arriving files per table"
    )
    follow.add_argument("--source", help=f"{source_help} that the job treats as static")
    follow.add_argument(
        "--target", required=True, help="folder for its table and checkpoint"
    )
    follow.add_argument(
        "--every", help="keep running with this pause, such as '10 minutes'"
    )
    follow.add_argument(
        "--horizon",
        type=_parse_horizon,
        help="a date or 'today'; later rows do not move the clock",
    )
    return parser
