"""A local session without ``spark.checkpoint.dir`` still gets a private folder.

Spark does not let a running session change that core setting, so the
fallback must keep its folder elsewhere.  The check runs in a separate process
whose Spark configuration folder holds no checkpoint setting.
"""

import os
import subprocess
import sys
import textwrap

from table_helpers import REPO

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    from pagetables import session
    from pagetables.operators import numbering

    spark = SparkSession.builder.master("local[2]").getOrCreate()
    assert spark.sparkContext.getConf().get("spark.checkpoint.dir", None) is None
    root = session.shared_root(spark)
    assert session.shared_root(spark) == root
    df = spark.range(50).selectExpr("id % 7 AS k")
    print(numbering.number_rows(df, ["k"]).agg({{"row_number": "max"}}).first()[0])
    """
)


def test_local_session_without_checkpoint_setting(tmp_path):
    conf = tmp_path / "conf"
    conf.mkdir()
    (conf / "spark-defaults.conf").write_text("spark.ui.enabled false\n")
    env = dict(os.environ, SPARK_CONF_DIR=str(conf))
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=REPO)],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-3000:]
    assert done.stdout.strip().splitlines()[-1] == "50"
