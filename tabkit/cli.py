"""Command line for the batch jobs, for use with ``spark-submit``.

    spark-submit tabkit/cli.py cover-model  <source> <output> [--seed 200]
    spark-submit tabkit/cli.py cover-model-csv <csv file or folder> <output> [--seed 200]
    spark-submit tabkit/cli.py exploratory  <source> <output>
    spark-submit tabkit/cli.py clean-table  <source> <output>
    spark-submit tabkit/cli.py csv-ingest   <source> <output>
    spark-submit tabkit/cli.py tuning       <source> <output> [--seed 200]

``source`` is the folder holding the tables as ``<name>.parquet``
(``cover-model-csv`` takes headerless 55-integer cover files instead); paths
may be any Hadoop file-system URI.
"""

from __future__ import annotations

import argparse

from tabkit.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabkit")
    parser.add_argument("job", choices=["cover-model", "cover-model-csv", "exploratory", "clean-table",
                                        "csv-ingest", "tuning"])
    parser.add_argument("source")
    parser.add_argument("output")
    parser.add_argument("--seed", type=int, default=200)
    args = parser.parse_args(argv)

    spark = build_session(f"tabkit-{args.job}")
    if args.job == "cover-model":
        from tabkit.plans.model_job import run_cover_model_job
        run_cover_model_job(spark, args.source, args.output, args.seed).show(truncate=False)
    elif args.job == "cover-model-csv":
        from tabkit.plans.model_job import run_cover_model_job_csv
        run_cover_model_job_csv(spark, args.source, args.output, args.seed).show(truncate=False)
    elif args.job == "exploratory":
        from tabkit.plans.profile_job import run_exploratory_job
        run_exploratory_job(spark, args.source, args.output).show(truncate=False)
    elif args.job == "clean-table":
        from tabkit.plans.tables import cover_clean_table
        print(cover_clean_table(spark, args.source, target=args.output).count(), "current cells")
    elif args.job == "csv-ingest":
        from tabkit.plans.tables import cover_csv_ingest
        print(cover_csv_ingest(spark, args.source, target=args.output).count(), "typed rows")
    else:
        from tabkit.plans.tuning import best_point, run_grid
        table = run_grid(spark, args.source, seed=args.seed)
        table.write.mode("overwrite").parquet(args.output)
        best_point(spark.read.parquet(args.output)).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
