import re

from tests.llm.support import documents, prose
from tests.support import create_df
from tests.test_readme import README
from yearbook.llm.token_shards import get_default_tokenizer_path, read_token_shards


def test_corpus_example_runs(spark, tmp_path):
    rows = [
        (doc_id, prose(doc_id, 50), ["books", "web"][doc_id % 2])
        for doc_id in range(20)
    ]
    documents(spark, rows, ", source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, [(1, prose(99, 20))], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    (example,) = re.findall(r"```python\n(from yearbook.llm.*?)```", README, re.DOTALL)
    for name in ("documents.parquet", "benchmark.parquet", "tokens/"):
        example = example.replace(f'"{name}"', repr(str(tmp_path / name)))
    exec(
        example.replace('"tokenizer.json"', repr(get_default_tokenizer_path())),
        {"spark": spark},
    )
    assert read_token_shards(spark, f"{tmp_path}/tokens").count() == 30
