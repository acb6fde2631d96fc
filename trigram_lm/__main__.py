"""Command line: run one job over a data folder, or build a model straight from corpus files.

    python -m trigram_lm list
    python -m trigram_lm run build_model_from_sequence_records /data/corpus /data/out/model
    python -m trigram_lm model sequence "/data/3gram/*.seq" /data/out/model
"""

from __future__ import annotations

import argparse
import sys

from trigram_lm.functions.text import HEBREW
from trigram_lm.operators.features import MODES
from trigram_lm.plans.catalog import jobs
from trigram_lm.plans.model import trigram_model
from trigram_lm.session import build_session
from trigram_lm.sources.sequence import read_ngram_sequencefile
from trigram_lm.sources.text import read_ngram_text

READERS = {
    "sequence": read_ngram_sequencefile,
    "text": read_ngram_text,
    "parquet": lambda spark, path: spark.read.parquet(path),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trigram_lm", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    run.add_argument("output", help="where to write the result (Parquet)")
    model = sub.add_parser("model", help="build a model from corpus files")
    model.add_argument("format", choices=sorted(READERS))
    model.add_argument("input", help="file, folder or glob of n-gram records")
    model.add_argument("output", help="where to write the count stages and the sorted text export (model_text)")
    model.add_argument("--alphabet", default=HEBREW, help="characters a word may have, as in a regex character class")
    model.add_argument("--mode", default="prefix", choices=MODES)
    for command in (run, model):
        command.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    if args.command == "model":
        spark = build_session(args.master)
        trigram_model(spark, READERS[args.format](spark, args.input), args.alphabet, args.mode, folder=args.output)
        return 0

    catalog = jobs()
    if args.command == "list":
        print("\n".join(sorted(catalog)))
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master)
    catalog[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
