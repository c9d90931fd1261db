from lastword.llm.__main__ import main
from lastword.statements import PACKAGE_DIR
from tests.llm.corpus import table


def test_cli_writes_result(spark, tmp_path):
    table(spark, [(1, "All rights reserved.")]).write.parquet(f"{tmp_path}/documents")
    main(["license_labels", str(tmp_path), f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").first().labels == "reserved"


def test_core_library_does_not_depend_on_llm_package():
    core_modules = (
        path for path in PACKAGE_DIR.rglob("*.py") if path.parent.name != "llm"
    )
    assert not [
        path for path in core_modules if "lastword.llm" in path.read_text("utf-8")
    ]
