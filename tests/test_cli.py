import os
import re

import golden
from martlens.__main__ import main


def test_cli_etl_then_profile(spark, tmp_path, capsys):
    src = golden.write_tables(spark, str(tmp_path / "src"))
    store = str(tmp_path / "store")
    main(["etl", "--source", src, "--store", store, "--rate", "0.25"])
    assert "master rows: 6" in capsys.readouterr().out
    main(["profile", "--store", store])
    out = capsys.readouterr().out
    assert re.search(r"\|shop_orders\s*\|6\s*\|8\s*\|", out), out
    assert os.path.isdir(os.path.join(store, "analytics_master"))
