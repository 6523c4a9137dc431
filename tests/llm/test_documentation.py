"""Test that the example in the corpus guide runs."""

import re
from pathlib import Path


def test_guide_example_runs(spark):
    guide = (Path(__file__).parents[2] / "docs/corpus.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", guide, re.DOTALL)
    namespace = {"spark": spark}
    exec(example, namespace)
    assert namespace["masked"].collect() == [(2, "Log in with [SECRET] today")]
