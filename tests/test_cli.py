"""The command line builds and exports the star with the running session."""

from __future__ import annotations

import os
import tempfile

from starforge.__main__ import main


def test_build_then_export(spark, capsys):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    work = tempfile.mkdtemp(prefix="cli-")
    main(["build", "--source", source, "--out", os.path.join(work, "star")])
    main(["export", "--source", source, "--out", os.path.join(work, "star"), "--to", os.path.join(work, "export"),
          "--client", "acme"])
    printed = capsys.readouterr().out
    assert "fato_empresa:" in printed and "acme/fato_empresa" in printed
    assert os.path.isdir(os.path.join(work, "export", "acme", "dim_uf"))
