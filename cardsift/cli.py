"""Command-line interface: ``python -m cardsift COMMAND``, or ``spark-submit cardsift/__main__.py COMMAND``.

Locations are Hadoop URIs. A topic is ``kafka://host:port/name`` or a directory.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardsift.frames import union_all
from cardsift.functions.fields import Field
from cardsift.jobs import exports as export_jobs
from cardsift.jobs import lake as lake_jobs
from cardsift.jobs import publish, recovery, system, train
from cardsift.operators import history as history_rows
from cardsift.operators.delivery import COMMIT_SCHEMA
from cardsift.operators.quarantine import GuardedScorer
from cardsift.plans import (
    alerts,
    custom,
    evaluation,
    features,
    lake,
    monitoring,
    publishing,
    screening,
    training,
)
from cardsift.schema import AMOUNT_THRESHOLD, SEED
from cardsift.session import build_session
from cardsift.sources.history import open_history
from cardsift.sources.lake import Hours, read_lake
from cardsift.sources.mllib_export import export_pipeline
from cardsift.sources.models import MllibPipeline, ModelCatalog, SavedModel
from cardsift.sources.topics import open_topic
from cardsift.streaming import custom as custom_jobs
from cardsift.streaming import feed, monitors
from cardsift.streaming import screening as screening_jobs
from cardsift.streaming.archive import Archive, start_archive
from cardsift.streaming.groups import ReaderGroup
from cardsift.streaming.memory import audit_dedup_state
from cardsift.streaming.phases import summarise_phase_timings, recorded_phases
from cardsift.streaming.progress import ProgressLog, throughput
from cardsift.streaming.runtime import Job, StreamSettings

log = logging.getLogger(__name__)

PLANS = {
    name: plan
    for module in (
        publishing,
        screening,
        custom,
        alerts,
        monitoring,
        lake,
        features,
        training,
        evaluation,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(plan).parameters) == ["spark", "data_dir"]
}


def _field(text: str) -> tuple[str, Column]:
    """Parse a spec like ``os=text:device/os`` into a name and a column. Numeric path segments are array indexes."""
    name, _, lookup = text.partition("=")
    accessor, _, path = lookup.partition(":")
    if accessor not in ("number", "text", "boolean", "json_type"):
        raise argparse.ArgumentTypeError(
            f"{accessor} is not number, text, boolean or json_type"
        )
    return name, getattr(
        Field(*(int(step) if step.isdigit() else step for step in path.split("/"))),
        accessor,
    )


_CALLABLE_OPTION = dict(type=pkgutil.resolve_name, metavar="MODULE:NAME")

# Argparse settings for each option, keyed by the command function's parameter name.
OPTIONS = {
    "source": dict(
        type=open_topic, required=True, metavar="TOPIC", help="the topic to read"
    ),
    "sink": dict(
        type=open_topic, required=True, metavar="TOPIC", help="the topic to write"
    ),
    "csv": dict(
        nargs="+",
        required=True,
        help="the CSV history; the first readable location is used",
    ),
    "lake": dict(required=True, help="the lake to read"),
    "bucket": dict(
        required=True, help="the bucket or folder that holds raw/transactions"
    ),
    "model": dict(type=SavedModel, required=True, help="the saved model's location"),
    "output": dict(required=True, help="where the result is stored"),
    "report": dict(
        required=True, help="where lines and deliveries that failed are reported"
    ),
    "commits": dict(required=True, help="a Parquet table of committed offsets"),
    "scalers": dict(required=True, help="a Parquet table with one scaler per model"),
    "trees": dict(required=True, help="a Parquet table with one row per tree"),
    "name": dict(required=True, help="the model's name in these tables"),
    "pipeline": dict(required=True, help="the location of a model in MLlib's format"),
    "rule": dict(
        action="append",
        required=True,
        metavar="NAME=SQL",
        help="a condition; may be repeated",
    ),
    "threshold": dict(
        type=float,
        default=AMOUNT_THRESHOLD,
        help="alert above this amount (%(default)s)",
    ),
    "once": dict(
        action="store_true", help="alert on each transaction only the first time"
    ),
    "echo": dict(
        action="store_true", help="also print every message that is passed on"
    ),
    "positions": dict(help="a folder in which each job records how far it has read"),
    "progress_log": dict(help="a folder in which each job logs its micro-batches"),
    "logs": dict(
        required=True, help="the folder that the jobs were given for this log"
    ),
    "period": dict(default="1 hour", help="the period to sum over (%(default)s)"),
    "field": dict(
        type=_field,
        action="append",
        required=True,
        metavar="NAME=TYPE:PATH",
        help="as os=text:device/os",
    ),
    "keep": dict(
        type=_field,
        action="append",
        default=[],
        metavar="NAME=TYPE:PATH",
        help="a field to store too",
    ),
    "stage": dict(
        _CALLABLE_OPTION,
        action="append",
        default=[],
        help="what makes a pipeline stage; may be repeated",
    ),
    "scorer": dict(
        _CALLABLE_OPTION,
        required=True,
        help="a function from features and a resource to scores",
    ),
    "function": dict(
        _CALLABLE_OPTION,
        required=True,
        help="a function from a record to any number of rows",
    ),
    "repair": dict(
        _CALLABLE_OPTION,
        default=recovery.unquote_numbers,
        help="a function of a payload; by default unquoting",
    ),
    "columns": dict(
        required=True,
        help="the columns that your function returns, as in 'score double'",
    ),
    "alert_when": dict(
        required=True, metavar="SQL", help="a condition on these columns"
    ),
    "scores": dict(help="a folder in which to store every score"),
    "single_line": dict(
        action="store_true", help="a line break ends a record even within quotes"
    ),
    "exports": dict(
        required=True, help="a CSV file or a folder of them, each with its own header"
    ),
    "labels": dict(
        required=True, help="a Parquet table of transactions with confirmed classes"
    ),
    "max_rows": dict(type=int, help="grow the trees on about this many rows at most"),
    "file_format": dict(
        choices=("parquet", "csv"), default="parquet", help="the lake's format"
    ),
    "keep_unlabelled": dict(
        action="store_true", help="store a missing class as null, not as 0"
    ),
    "share": dict(
        type=Fraction,
        default=train.SAMPLE_FRACTION,
        help="the sample's share (%(default)s)",
    ),
    "seed": dict(
        type=int, default=SEED, help="the seed of sample and forest (%(default)s)"
    ),
    "earlier_lake": dict(
        action="append", default=[], help="another lake to learn from"
    ),
    "retrain_seconds": dict(
        type=float, default=86_400, help="the pause between retrainings"
    ),
    "plan": dict(
        choices=sorted(PLANS),
        required=True,
        metavar="NAME",
        help="one of the plans below",
    ),
    "data": dict(required=True, help="the folder of exported tables"),
    "save_to": dict(
        help="a new Parquet folder for the result; otherwise its first rows are printed"
    ),
    "checkpoint": dict(required=True, help="where progress is saved"),
    "drain": dict(action="store_true", help="handle what has arrived, then end"),
    "interval": dict(type=float, help="seconds between micro-batches"),
    "first_hour": dict(metavar="yyyy-MM-dd--HH", help="the first hour to handle"),
    "last_hour": dict(metavar="yyyy-MM-dd--HH", help="the last hour to handle"),
}
# Parameters that are built from several options.
OPTION_GROUPS = {
    "settings": (StreamSettings, ("checkpoint", "drain", "interval")),
    "hours": (Hours, ("first_hour", "last_hour")),
}

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.strip("_").replace("_", "-")] = function
    return function


def _save_or_return(df: DataFrame, save_to: str | None) -> DataFrame | None:
    return df.write.parquet(save_to) if save_to else df


def _tracking_kwargs(
    name: str, positions: str | None, progress_log: str | None
) -> dict:
    """Build the keyword arguments for a job's optional offset tracking and progress logging."""
    return {
        "group": ReaderGroup(name, positions) if positions else None,
        "progress": ProgressLog(name, progress_log) if progress_log else None,
    }


def _rules(specs: Sequence[str]) -> dict[str, Column]:
    return {
        name: expr(condition)
        for name, condition in (spec.split("=", 1) for spec in specs)
    }


@command
def _publish(spark, csv, sink, report):
    """Publish the CSV history to a topic, one JSON message per line."""
    publish.publish_history(spark, csv, sink, publish.PublishReport(report))


@command
def _publish_export(spark, exports, sink, report, single_line):
    """Publish a CSV export with any schema to a topic, using its header for field names."""
    publish.publish_export(
        spark, exports, sink, publish.PublishReport(report), not single_line
    )


@command
def _republish(spark, lake, sink, hours):
    """Replay the lake onto a topic."""
    publish.republish_lake(spark, lake, sink, hours)


@command
def _load_history(spark, csv, output):
    """Load the CSV history into a typed table and quarantine malformed lines."""
    publish.load_history(spark, csv, output)


@command
def _rule_alerts(
    spark, source, sink, threshold, once, positions, progress_log, settings
):
    """Raise an alert for every amount above the threshold."""
    if once and (positions or progress_log):
        raise ValueError("--once cannot record positions or log its batches")
    if once:
        return screening_jobs.start_deduplicated_alerts(
            spark, source, sink, settings, threshold
        )
    tracking = _tracking_kwargs("rule", positions, progress_log)
    return screening_jobs.start_rule_alerts(
        spark, source, sink, settings, threshold, **tracking
    )


@command
def _audit_memory(spark, source, checkpoint, save_to):
    """List the transactions in the deduplication state of rule-alerts --once, with their published alerts."""
    return _save_or_return(audit_dedup_state(spark, checkpoint, source), save_to)


@command
def _custom_alerts(spark, source, sink, rule, settings):
    """Raise alerts using custom SQL conditions on tx_time, v1 .. v28 and amount."""
    return screening_jobs.start_named_rule_alerts(
        spark, source, sink, _rules(rule), settings
    )


@command
def _field_alerts(spark, source, sink, field, rule, settings):
    """Raise alerts using custom SQL conditions on message fields at any JSON path."""
    return custom_jobs.start_field_rule_alerts(
        spark, source, sink, _rules(rule), settings, dict(field)
    )


@command
def _scorer_alerts(spark, source, sink, scorer, columns, alert_when, output, settings):
    """Raise alerts using a custom scorer, and quarantine messages that cause it to fail."""
    guarded_scorer = GuardedScorer(scorer, columns)
    condition = expr(alert_when)
    return custom_jobs.start_guarded_scorer_alerts(
        spark, source, sink, guarded_scorer, condition, output, settings
    )


@command
def _retry_failures(spark, sink, scorer, columns, alert_when, output):
    """Score the messages that scorer-alerts has set aside again, with a mended scorer."""
    custom_jobs.retry_failures(
        spark, sink, GuardedScorer(scorer, columns), expr(alert_when), output
    )


@command
def _map_records(spark, source, function, columns, output, settings):
    """Apply a custom function to each message and append the resulting rows to a table."""
    return custom_jobs.start_record_map(
        spark, source, function, columns, output, settings
    )


@command
def _model_alerts(spark, source, sink, model, echo, positions, progress_log, settings):
    """Raise an alert for every message that the saved model flags."""
    tracking = _tracking_kwargs("model", positions, progress_log)
    return screening_jobs.start_model_alerts(
        spark, source, sink, model, settings, echo, **tracking
    )


@command
def _pipeline_alerts(spark, source, sink, pipeline, scores, settings):
    """Raise an alert whenever a saved MLlib model of any type predicts fraud."""
    return custom_jobs.start_classifier_alerts(
        spark, source, sink, pipeline, settings, scores
    )


@command
def _archive(
    spark,
    source,
    bucket,
    file_format,
    keep_unlabelled,
    keep,
    echo,
    positions,
    progress_log,
    settings,
):
    """Archive a topic to a lake partitioned by hour."""
    archive = Archive(bucket, file_format)
    tracking = _tracking_kwargs("archive", positions, progress_log)
    unlabelled_class = None if keep_unlabelled else 0
    return start_archive(
        spark,
        source,
        archive,
        settings,
        unlabelled_class,
        echo,
        further=dict(keep),
        **tracking,
    )


@command
def _screen(
    spark, source, sink, bucket, model, threshold, positions, progress_log, settings
):
    """Run the rule, model and archive jobs concurrently."""
    deployment = system.Deployment(
        source, sink, Archive(bucket), settings, positions, progress_log
    )
    return system.start_screening(spark, deployment, model, threshold)


@command
def _throughput(spark, logs, period, save_to):
    """Show input counts, output counts and durations from the rule, model and archive job logs."""
    batches_df = union_all(
        ProgressLog(name, logs).batches(spark).read() for name in system.SCREENING_JOBS
    )
    return _save_or_return(throughput(batches_df, period), save_to)


@command
def _phase_timings(spark, logs, save_to):
    """Show the time spent in each phase by streaming jobs run with --phase-log."""
    return _save_or_return(summarise_phase_timings(spark, logs), save_to)


@command
def _backlog(spark, source, sink, bucket, positions, checkpoint, save_to):
    """Show the consumer lag of the rule, model and archive jobs, whether or not they are running."""
    deployment = system.Deployment(
        source, sink, Archive(bucket), StreamSettings(checkpoint), positions
    )
    return _save_or_return(system.job_backlogs(spark, deployment), save_to)


@command
def _serve(spark, source, sink, bucket, model, earlier_lake, retrain_seconds, settings):
    """Archive and score a topic, retrain periodically, and promote each improved model."""
    deployment = system.Deployment(source, sink, Archive(bucket), settings)
    system.LearningService(deployment, model, earlier_lake).run(spark, retrain_seconds)


@command
def _run_all(spark, csv, source, sink, bucket, model, report, checkpoint):
    """Train on the history, publish it, score and archive it, and collect the alerts."""
    deployment = system.Deployment(
        source, sink, Archive(bucket), StreamSettings(checkpoint)
    )
    outcomes_df = system.train_publish_and_screen(spark, csv, deployment, model, report)
    return outcomes_df.groupBy("archived", "tx_class", "scorable", "alerted").count()


@command
def _alert_feed(spark, source, output, settings):
    """Consume the alert topic into a table."""
    return feed.start_alert_feed(spark, source, output, settings)


@command
def _resume_feed(spark, source, commits, output, settings):
    """Consume the alert topic from the offsets committed by a previous consumer."""
    commits_df = spark.read.schema(COMMIT_SCHEMA).parquet(commits)
    return feed.start_resumed_feed(spark, source, commits_df, output, settings)


@command
def _alert_cases(spark, source, output, settings):
    """Maintain a table with one case per alerted transaction."""
    return feed.start_case_table(spark, source, output, settings)


@command
def _monitor_transactions(spark, source, model, output, settings):
    """Maintain tables of alert rates, model quality, feature drift, late messages and frequent amounts."""
    scaler = model.load(spark).scaler
    return Job.of(
        lambda: monitors.start_alert_rate(
            spark, source, model, f"{output}/alert_rate", settings
        ),
        lambda: monitors.start_model_quality(
            spark, source, model, f"{output}/model_quality", settings
        ),
        lambda: monitors.start_feature_shift(
            spark, source, scaler, f"{output}/feature_shift", settings
        ),
        lambda: monitors.start_late_messages(
            spark, source, f"{output}/late_messages", settings
        ),
        lambda: monitors.start_frequent_amounts(
            spark, source, f"{output}/frequent_amounts", settings
        ),
    )


@command
def _monitor_alerts(spark, source, output, settings):
    """Maintain the table used to detect alert bursts."""
    return monitors.start_alert_bursts(spark, source, output, settings)


@command
def _train_full(spark, csv, model):
    """Train the small random forest on the full CSV history."""
    train.train_full(spark, csv, model)


@command
def _train_sampled(spark, csv, model, share, seed, max_rows):
    """Train the deep random forest on a stratified sample of the CSV history."""
    train.train_sampled(
        spark,
        csv,
        model,
        share,
        replace(train.SAMPLED_CONFIG, seed=seed, max_rows=max_rows),
    )


@command
def _retrain(spark, lake, model, hours):
    """Train the small random forest on the lake, replacing the saved model."""
    train.retrain_from_lake(spark, lake, model, hours)


@command
def _promote(spark, lake, model, max_rows, hours):
    """Train the deep random forest on the lake, and promote it only if it outperforms the saved model."""
    train.retrain_and_promote(
        read_lake(spark, lake, hours),
        model,
        replace(train.SAMPLED_CONFIG, max_rows=max_rows),
    )


@command
def _train_pipeline(spark, lake, pipeline, stage, hours):
    """Train a pipeline of custom stages, scaler and random forest on a lake or typed table, and save it."""
    train.train_pipeline(
        spark, lake, pipeline, [factory() for factory in stage], hours=hours
    )


@command
def _promote_pipeline(spark, lake, pipeline, stage, hours):
    """Train custom stages, scaler and forest on the lake; save the pipeline only if it outperforms the saved model."""
    train.promote_pipeline(
        read_lake(spark, lake, hours), pipeline, [factory() for factory in stage]
    )


@command
def _train_baseline(spark, lake, pipeline):
    """Train a logistic regression on a lake or typed table, and save it as a pipeline."""
    train.train_baseline(spark, lake, pipeline)


@command
def _import_model(spark, scalers, trees, name, model):
    """Import an externally trained model so that the jobs can load it."""
    model.save(spark, ModelCatalog(scalers, trees)[name].load(spark))


@command
def _import_pipeline(spark, pipeline, model):
    """Import an MLlib pipeline (assembler, scaler and random forest) so that the jobs can load it."""
    model.save(spark, MllibPipeline(pipeline).load(spark))


@command
def _export_pipeline(spark, model, pipeline):
    """Export a saved model as an MLlib pipeline that any Spark application can load."""
    export_pipeline(spark, model.load(spark, any_features=True), pipeline)


@command
def _load_exports(spark, exports, output):
    """Load CSV files into one typed table, taking each file's columns from its own header."""
    export_jobs.load_exports(spark, exports, export_jobs.LoadedExports(output))


@command
def _load_inferred(spark, exports, output, single_line):
    """Load CSV files with string and numeric columns into one table, inferring the schema from all rows."""
    export_jobs.load_inferred(spark, exports, output, not single_line)


@command
def _train_on_export(spark, exports, model):
    """Train the small random forest on a CSV export, using all columns except Time and Class as features."""
    export_jobs.train_on_export(spark, exports, model)


@command
def _score_export(spark, exports, model, save_to):
    """Score a CSV export using the feature names saved with the model."""
    return _save_or_return(export_jobs.score_export(spark, exports, model), save_to)


@command
def _correct_labels(spark, lake, labels, hours):
    """Write confirmed labels into the lake."""
    lake_jobs.correct_labels(spark, lake, labels, hours)


@command
def _recover_rejects(spark, bucket, repair, keep_unlabelled, keep, hours):
    """Apply a repair function to the archive's rejected records, and move those now valid to the lake."""
    archive = Archive(bucket)
    unlabelled_class = None if keep_unlabelled else 0
    recovery.recover_rejects(
        spark,
        archive.rejects_location,
        archive.lake_location,
        repair,
        hours,
        unlabelled_class,
        further=dict(keep),
    )


@command
def _recover_and_screen(
    spark, bucket, sink, model, threshold, repair, keep_unlabelled, keep, hours
):
    """Recover the archive's rejected records, and raise the rule and model alerts missed while they were invalid."""
    archive = Archive(bucket)
    unlabelled_class = None if keep_unlabelled else 0
    detectors = recovery.LateScreening(sink, model, threshold)
    recovery.recover_rejects(
        spark,
        archive.rejects_location,
        archive.lake_location,
        repair,
        hours,
        unlabelled_class,
        detectors,
        dict(keep),
    )


@command
def _create_training_table(spark, csv, output):
    """Create a training table from the CSV history, with one labelled row per transaction."""
    valid_df = history_rows.good_rows(open_history(spark, csv).lines)
    train.create_training_table(valid_df, output)


@command
def _merge_training_table(spark, lake, output, hours):
    """Merge hourly lake partitions into the training table."""
    train.merge_into_training_table(spark, lake, output, hours)


@command
def _copy_lake(spark, lake, bucket, hours):
    """Copy the lake to a bucket and verify the copy."""
    lake_jobs.copy_lake(spark, lake, bucket, hours)


@command
def _compact_lake(spark, lake, output, hours):
    """Compact the lake into fewer, larger files."""
    lake_jobs.compact_lake(spark, lake, output, hours)


@command
def _deduplicate_lake(spark, lake, output):
    """Write a deduplicated copy of the lake, with one row per transaction."""
    lake_jobs.deduplicate_lake(spark, lake, output)


@command
def _migrate_lake(spark, lake, output, report, hours):
    """Migrate a legacy text-format lake to Parquet."""
    lake_jobs.migrate_text_lake(spark, lake, output, report, hours)


@command
def _backfill_alerts(spark, lake, model, output, hours):
    """Backfill alerts by scoring the lake with the saved model."""
    lake_jobs.backfill_alerts(spark, lake, model, output, hours)


@command
def _report(spark, plan, data, save_to):
    """Run a built-in plan on a directory of exported tables."""
    return _save_or_return(PLANS[plan](spark, data), save_to)


def _parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)[1:]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cardsift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in _parameter_names(function):
            for option in (
                OPTION_GROUPS[parameter][1]
                if parameter in OPTION_GROUPS
                else [parameter]
            ):
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **OPTIONS[option]
                )
        if "settings" in _parameter_names(function):
            subparser.add_argument(
                "--phase-log", help="a folder for Spark's timings of each micro-batch"
            )
    report_parser = subparsers.choices["report"]
    report_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    report_parser.epilog = "plans:\n" + "\n".join(
        f"  {name:32}{plan.__doc__}" for name, plan in PLANS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command to completion. Log an error and return exit status 1 for missing or invalid input."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)
    function = COMMANDS[options["command"]]
    with ExitStack() as stack:
        try:
            for parameter, (factory, option_names) in OPTION_GROUPS.items():
                if parameter in _parameter_names(function):
                    options[parameter] = factory(
                        *(options[name] for name in option_names)
                    )
            session = spark or build_session(f"cardsift {options['command']}")
            if options.get("phase_log"):
                stack.enter_context(recorded_phases(session, options["phase_log"]))
            result = function(
                session,
                *(options[parameter] for parameter in _parameter_names(function)),
            )
        except (FileNotFoundError, ValueError) as error:
            log.error("%s", error)
            return 1
        if isinstance(result, Job):
            stack.enter_context(result).wait()
        elif isinstance(result, DataFrame):
            result.show(50)
    return 0
