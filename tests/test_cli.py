"""The command line runs both jobs from table files to CSV outputs."""

from __future__ import annotations

import csv
import glob
import io

from buzzline.__main__ import main


def _rows(folder: str) -> list[list[str]]:
    (part,) = glob.glob(f"{folder}/part-*.csv")
    with open(part, newline="", encoding="utf-8") as f:
        return list(csv.reader(io.StringIO(f.read())))


def test_link_and_trends_commands(spark, data_root, tmp_path, capsys):
    root = f"{data_root}/sf0.001"
    main(
        [
            "link",
            "--posts", f"{root}/forum_posts.parquet",
            "--comments", f"{root}/forum_comments.parquet",
            "--format", "parquet",
            "--out", str(tmp_path / "link"),
            "--single-file",
        ]
    )
    portable = _rows(str(tmp_path / "link/pairs_portable"))
    assert portable[0] == ["post_id", "post_title", "post_created_utc", "comment_body", "comment_created_utc"]
    assert len(portable) > 1
    main(
        [
            "trends",
            "--series", f"{root}/trend_series.parquet",
            "--daily", f"{root}/trend_daily.parquet",
            "--overall", f"{root}/trend_overall.parquet",
            "--out", str(tmp_path / "trends"),
            "--single-file",
        ]
    )
    adjusted = _rows(str(tmp_path / "trends"))
    assert adjusted[0] == ["", "keyword", "geo", "date", "adjusted_value"]
    assert [int(r[0]) for r in adjusted[1:]] == list(range(len(adjusted) - 1))
    assert "adjusted trends written" in capsys.readouterr().out
