"""The command line runs a single job and writes its result."""

import tempfile

from martforge.__main__ import main
from martforge.plans import jobs
from tests.conftest import data_dir


def test_job_command_writes_the_job_result(spark):
    out = tempfile.mkdtemp(prefix="run-") + "/daily"
    main(["job", "daily_global_sales", "--landing", data_dir("sf0.001"), "--output", out])
    written = spark.read.parquet(out)
    direct = jobs.daily_global_sales(spark, data_dir("sf0.001"))
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0
