"""Run one job from the command line.

    python -m topicfolio gap_portfolio /data/portfolio --show 20
    python -m topicfolio dashboard_export /data/portfolio --master yarn
    python -m topicfolio unit_concept_latest /data/portfolio --out /data/marts/unit_concept_latest
    python -m topicfolio unit_dashboard_slice /data/portfolio --unit https://ror.example/0abc
    python -m topicfolio custom_refresh /data/portfolio --seeds /data/seeds --start 2018-01-01 --threshold 3 --window 5

The job reads the tables under the data folder; ``--out`` writes its result
as Parquet (overwriting), otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from topicfolio.plans import catalog_jobs, comparison_jobs, harvest_jobs, marts_jobs, stream_jobs


def available_jobs() -> dict:
    jobs = {}
    for module in (marts_jobs, harvest_jobs, catalog_jobs, comparison_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="topicfolio", description="Run a topicfolio job over a data folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (overwrites)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and written tables")
    settings = parser.add_argument_group("settings, for jobs that take them")
    settings.add_argument("--unit", help="return this unit's rows only")
    settings.add_argument("--seeds", dest="seeds_dir", help="folder with roster.csv, unit_aliases.csv and author_overrides.csv")
    settings.add_argument("--start", help="first day of works to harvest")
    settings.add_argument("--threshold", type=int, help="author hits for critical mass")
    settings.add_argument("--window", dest="n", type=int, help="observed years that growth spans")
    settings.add_argument("--as-of", dest="as_of", default=dt.date.today().isoformat(),
                          help="the day that recent works count from; today by default")
    args = parser.parse_args(argv)
    chosen = {k: v for k in ("unit", "seeds_dir", "start", "threshold", "n", "as_of") if (v := getattr(args, k)) is not None}
    taken = inspect.signature(jobs[args.job]).parameters
    if "settings" in taken:
        taken = {**taken, "n": None, "threshold": None, "as_of": None}
    if unknown := chosen.keys() - taken.keys() - {"as_of"}:
        parser.error(f"{args.job} doesn't take {', '.join(sorted(unknown))}")
    chosen = {k: v for k, v in chosen.items() if k in taken}

    from topicfolio.session import build_session, scale_conf
    from topicfolio.sources.folders import folder_bytes

    spark = build_session(master=args.master)
    for key, value in scale_conf(folder_bytes(spark, args.data_dir), spark.sparkContext.defaultParallelism).items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = jobs[args.job](spark, args.data_dir, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
