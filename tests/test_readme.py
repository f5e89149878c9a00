"""Check that the README stays in sync with the library. The extract contains synthetic data."""

import re
from pathlib import Path

from tests.support import read_csv_parts
from yearbook.jobs import all_jobs
from yearbook.plans import steps

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")

EXTRACT = """Country Name,Country Code,Indicator Name,Indicator Code,2010,2015
Chile,CHL,Literacy,SE.ADT.LITR.ZS,50,60
Japan,JPN,Literacy,SE.ADT.LITR.ZS,80,84
"""


def test_python_example_runs(spark, tmp_path, capsys):
    (tmp_path / "extract.csv").write_text(EXTRACT)
    (example,) = re.findall(r"```python\n(import yearbook\n.*?)```", README, re.DOTALL)
    for name in ("extract.csv", "ranking/"):
        example = example.replace(f'"{name}"', repr(str(tmp_path / name)))
    exec(example, {})
    assert [row[0] for row in read_csv_parts(tmp_path / "ranking")[1]] == [
        "Chile",
        "Japan",
    ]
    assert (
        "|Chile|Japan|SE.ADT.LITR.ZS|-24.0|15.0|-1|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_all_jobs_except_single_steps_are_documented():
    job_names = [
        name for name, job in all_jobs().items() if job.__module__ != steps.__name__
    ]
    assert [name for name in job_names if f"`{name}`" not in README] == []
