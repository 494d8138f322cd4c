"""Opaque files are read byte for byte; those without content give no record."""

from coinsleuth.sources.files import read_binary_files


def test_binary_files_keep_their_bytes(spark, tmp_path):
    files = {"all.bin": bytes(range(256)) * 5, "empty.bin": b"", "deeper/crlf.bin": b"\r\n\x00\xff", "note.txt": b"no"}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    found = {r.path.rpartition(f"{tmp_path.name}/")[2]: (r.length, bytes(r.content))
             for r in read_binary_files(spark, str(tmp_path), "*.bin").collect()}
    assert found == {name: (len(c), c) for name, c in files.items() if c and name.endswith(".bin")}
