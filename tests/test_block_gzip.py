"""Text in many small gzip members, read from any of them on."""

import gzip
import random
import struct
import zlib

import pytest

from cnvloom.sources import block_gzip as BG
from cnvloom.sources import io


def write_blocks(path, data, sizes):
    """Write block gzip the way genomic tools do, with members of the given text sizes."""
    with open(path, "wb") as f:
        at = 0
        while at < len(data) or at == 0:
            size = next(sizes)
            packer = zlib.compressobj(6, zlib.DEFLATED, -15)
            text = data[at:at + size]
            body = packer.compress(text) + packer.flush()
            f.write(b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0" + struct.pack("<H", len(body) + 25) + body
                    + struct.pack("<II", zlib.crc32(text), len(text)))
            at += size
        f.write(bytes.fromhex("1f8b08040000000000ff0600424302001b0003000000000000000000"))
    assert gzip.open(path).read() == data


def sizes(seed, largest):
    rng = random.Random(seed)
    while True:
        yield rng.randint(1, largest)


@pytest.mark.parametrize("largest, ending", [(40, ""), (40, "\n"), (3000, "\n")])
def test_every_cut_gives_the_same_lines(spark, tmp_path, largest, ending):
    rng = random.Random(largest)
    lines = ["é" * rng.choice([0, 1, 5, 30, 500]) + str(k) for k in range(120)]
    path = str(tmp_path / "lines.txt.gz")
    write_blocks(path, ("\n".join(lines) + ending).encode(), sizes(1, largest))
    for cut in (397, 5000, 1 << 20):
        df = BG.read_lines(spark, path, cut)
        assert [r.value for r in df.collect()] == lines
        assert cut > 397 or df.rdd.getNumPartitions() > 1
    assert [r.value for r in BG.read_lines(spark, path, 997, skip_first=True).collect()] == lines[1:]


def test_tables_read_alike_from_both_kinds_of_gzip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BG, "RANGE_BYTES", 100)
    texts = {
        io.read_calls: "SampleID\tchr\tStart\tEnd\tType\tScore\n" + "".join(f"00{k}\tchr1\t{k}\t{k + 9}\tDEL\t{'' if k % 3 else k / 2}\n" for k in range(200)),
        io.read_gtf: "#!made up\n" + "".join(f'1\tx\texon\t{k}\t{k + 5}\t.\t+\t.\tgene_id "g{k}"; tag "a b";\n' for k in range(200)),
        io.read_intervals: "".join(f"chr1\t{k}\t{k + 5}\tmore\n" for k in range(200)),
        io.read_annotation_tab: "## made up\n#Gene\tExtra\n" + "".join(f"g{k}\t-\n" for k in range(200)),
    }
    for k, (read, text) in enumerate(texts.items()):
        plain, blocks = str(tmp_path / f"{k}-plain.tsv.gz"), str(tmp_path / f"{k}-blocks.tsv.gz")
        with gzip.open(plain, "wb") as f:
            f.write(text.encode())
        write_blocks(blocks, text.encode(), sizes(k, 300))
        assert BG.is_block_gzip(blocks) and not BG.is_block_gzip(plain)
        got, want = read(spark, blocks), read(spark, plain)
        assert got.dtypes == want.dtypes and got.count() == 200
        assert got.collect() == want.collect()
