"""Hand-worked cases of rules that are easy to get wrong."""

import io
import tarfile
from seastate.operators.maintenance import get_or_create_keys
from seastate.sources import float_files, listings


def _tar(members):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return out.getvalue()


def test_members_at_any_depth_and_damaged_archives(spark):
    nested = _tar([("a.nc", b"deep")])
    for level in range(12):
        nested = _tar([(f"{level}.tgz", nested)])
    rows = [("x/deep.tgz", nested), ("x/broken.tgz", b"made-up bytes, not an archive")]
    got = float_files.archive_members(spark.createDataFrame(rows, "path string, content binary")).collect()
    assert {(r.archive, r.path, r.error is None) for r in got} == {("deep.tgz", "a.nc", True), ("broken.tgz", None, False)}


def test_only_the_href_attribute_is_a_link(spark):
    links = ['<a data-href="x">argo_ab202401.tgz</a>', '<a class="c" href="y">argo_ab202402.tgz</a>', "<A HREF=z>argo_ab202403.tgz</A>"]
    pages = spark.createDataFrame([(1, " ".join(links))], "page_id long, html string")
    assert sorted(r.href for r in listings.archive_listing(pages).collect()) == ["y", "z"]


def test_a_name_stored_twice_gives_one_id(spark):
    cruises = spark.createDataFrame([(7, "A"), (3, "A"), (5, None)], "id long, name string")
    names = spark.createDataFrame([("A",), (None,), ("B",)], "name string")
    stored, keyed = get_or_create_keys(cruises, names, ["name"])
    got = {r.name: r.id for r in keyed.collect()}
    assert keyed.count() == 3 and got["A"] == 3 and got[None] == 5 and stored.count() == 4
