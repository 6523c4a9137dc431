"""Tests that the README example runs and that every query is documented."""

import re
from datetime import date
from pathlib import Path

from annals.queries.index import all_queries
from tests.support import bag

ROOT = Path(__file__).parents[1]


def test_readme_example_returns_expected_prices(spark, tmp_path):
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    namespace = {"spark": spark, "folder": str(tmp_path)}
    exec(example, namespace)
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    assert bag(namespace["prices"].select("as_of", "sku", "price")) == bag(
        [(february, "tea", 3.0), (february, "jam", 4.0), (march, "tea", 3.5)]
    )


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "docs/queries.md").read_text(), re.MULTILINE
    )
    assert sorted(documented) == sorted(all_queries())
