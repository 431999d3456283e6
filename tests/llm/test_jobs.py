import pytest

from spendscope.llm import jobs
from spendscope.llm.queries import TOKENIZER_FILE, load
from spendscope.llm.tokenizing import tokenizer_path
from spendscope.sources.tables import get_table_path


def run_job(command, **options):
    jobs.main(
        [
            command,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


@pytest.mark.parametrize("job", jobs.JOBS)
def test_every_job_has_cli_command_with_help(job, capsys):
    with pytest.raises(SystemExit):
        jobs.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_commands_chain_into_pipeline(spark, odd_corpus, tmp_path):
    docs_path, benchmark_path = (
        get_table_path(odd_corpus, name) for name in ("documents", "benchmark")
    )
    clean_path, model_path, scores_path, sequences_path = (
        tmp_path / name for name in ("clean", "model", "scores", "sequences")
    )
    run_job(
        "decontaminate",
        docs_path=docs_path,
        benchmark_path=benchmark_path,
        output_path=clean_path,
    )
    run_job("train-ppm", docs_path=clean_path, model_path=model_path, order=3)
    with pytest.raises(FileNotFoundError, match="order=4"):
        run_job(
            "score",
            docs_path=clean_path,
            model_path=model_path,
            output_path=scores_path,
        )
    run_job(
        "score",
        docs_path=clean_path,
        model_path=model_path,
        output_path=scores_path,
        order=3,
    )
    run_job(
        "pack",
        docs_path=clean_path,
        output_path=sequences_path,
        tokenizer_file=tokenizer_path(TOKENIZER_FILE),
        end_id=2,
    )
    assert (
        spark.read.parquet(str(scores_path)).filter("ppm.log10_probability < 0").count()
        == load(spark, odd_corpus).count()
    )
    assert spark.read.parquet(str(sequences_path)).selectExpr(
        "length(ids)"
    ).distinct().collect() == [(4 * 4096,)]
