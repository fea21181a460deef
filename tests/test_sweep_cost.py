from returnrisk.operators import metrics
from returnrisk.schemas import LABEL
from returnrisk.session import create_local_df
from tests.support import assert_same_rows


def test_threshold_sweep_counts_per_group_without_unbounded_following_window(
    spark, capsys
):
    rows = [(1, 1, 1.0), (1, 1, 0.2), (1, 0, 0.5), (None, 0, 0.1)]
    scored_df = create_local_df(
        spark, rows, {"upload_id": "bigint", LABEL: "int", "score": "double"}
    )
    sweep_df = metrics.threshold_sweep(scored_df, ["upload_id"], steps=2)
    expected = [(1, 0, 2, 1, 0, 0), (1, 1, 1, 1, 1, 0), (1, 2, 1, 0, 1, 1)]
    expected += [(None, 0, 0, 1, 0, 0), (None, 1, 0, 0, 0, 1), (None, 2, 0, 0, 0, 1)]
    assert_same_rows(
        sweep_df.select("upload_id", "step", "tp", "fp", "fn", "tn"), expected
    )
    sweep_df.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "currentrow$(), unboundedfollowing$()" not in plan
