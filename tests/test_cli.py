"""The command line loads a warehouse and prints a report and an audit."""

import os

from hearthmart.__main__ import main


def test_load_report_and_audit(spark, data_root, tmp_path, capsys):
    sources = os.path.join(data_root, "sf0.001")
    wh = str(tmp_path / "wh")
    main(["load", "--sources", sources, "--warehouse", wh, "--load-date", "2025-01-01", "--since", "2019-01-01",
          "--date-basis", "service"])
    main(["report", "top_states", "--warehouse", wh, "--start", "2023-01-01", "--end", "2023-12-31"])
    main(["audit", "status_domain_audit", "--sources", sources])
    out = capsys.readouterr().out
    assert '"fact_service"' in out and "|rank|state|services|" in out and "|table_name" in out
