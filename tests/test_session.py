import os
import subprocess
import sys

SCRIPT = """
from parcelscope.session import get_session
from parcelscope.sources.tables import table_root
spark = get_session(master="local[1]")
print(spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.ui.enabled"), table_root(spark))
"""


def test_settings_given_at_submission_win_over_defaults(tmp_path):
    given = "--conf spark.sql.session.timeZone=Asia/Tokyo --conf spark.parcelscope.tables.root=/lake/marts pyspark-shell"
    repository = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS": given, "PYTHONPATH": os.pathsep.join([repository, os.environ.get("PYTHONPATH", "")])}
    env.pop("PYSPARK_GATEWAY_PORT", None)
    out = subprocess.run([sys.executable, "-c", SCRIPT], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=120)
    assert out.stdout.split() == ["Asia/Tokyo", "true", "false", "/lake/marts"], out.stderr[-2000:]
