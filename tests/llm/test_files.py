import pytest

from yearbook.llm.files import create_file, open_file


def test_create_file_is_atomic_with_failed_or_concurrent_writers(tmp_path):
    uri = f"file:{tmp_path}/new folder/part-0"
    with pytest.raises(InterruptedError), create_file(uri) as failed_writer:
        failed_writer.write(b"half")
        raise InterruptedError
    assert list(tmp_path.glob("*/part-*")) == []

    with create_file(uri) as slow_writer, create_file(uri) as fast_writer:
        for writer in (slow_writer, fast_writer):
            writer.write(b"whole")
    with open_file(uri) as file:
        assert file.read() == b"whole"
