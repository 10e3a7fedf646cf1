"""Archives read in ranges give what they hold, on archives made up for the test."""

import random
import zipfile

from quakeset.sources.files import scan_archives
from quakeset.sources.zips import SIGNATURE, unpack_archives


def test_members_of_large_archives_come_from_many_ranges(spark, tmp_path):
    """Members that hold the start of a member themselves, and ranges much smaller than a member."""
    rng = random.Random(2)
    (tmp_path / "sub").mkdir()
    wanted = {}
    for k, method in enumerate([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]):
        path = tmp_path / "sub" / f"a{k}.ZIP"
        with zipfile.ZipFile(path, "w", method) as out:
            out.mkdir("folder")
            for n in range(12):
                data = rng.choice([b"", rng.randbytes(5000), SIGNATURE.encode() * 9, b"x" + SIGNATURE.encode() + rng.randbytes(900), b"\r\n" * 700])
                out.writestr(f"folder/é{n}.txt", data)
                wanted[f"{path}/folder/é{n}.txt"] = data
    inner = (tmp_path / "sub" / "a1.ZIP").read_bytes()
    with zipfile.ZipFile(tmp_path / "outer.zip", "w") as out:
        out.writestr("inner.zip", inner)
    wanted[f"{tmp_path}/outer.zip/inner.zip"] = inner
    damaged = bytearray(inner)
    damaged[len(inner) // 3] ^= 255
    (tmp_path / "damaged.zip").write_bytes(damaged)
    (tmp_path / "none.zip").write_bytes(b"no archive")
    (tmp_path / "short.zip").write_bytes(inner[:-30])
    (tmp_path / "other.txt").write_bytes(inner)
    with zipfile.ZipFile(tmp_path / "empty.zip", "w"):
        pass
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        table = unpack_archives(spark, str(tmp_path))
        found = {r.path: r for r in table.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lost = {f"{tmp_path}/{name}.zip" for name in ("damaged", "none", "short")}
    assert {path: bytes(r.content) for path, r in found.items() if r.content is not None} == wanted
    assert {path for path, r in found.items() if r.content is None} == lost
    assert all(r.length == len(r.content) and r.modified for r in found.values() if r.content is not None)
    errors = {r.path for r in scan_archives(table.where("content is null")).collect() if r.error == "bad_archive"}
    assert errors == lost
