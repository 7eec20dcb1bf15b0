"""Licence texts in changed spelling are found, near misses are not."""

import re
import textwrap

from tillsight.llm.licenses import ISC_GRANT, ISC_WARRANTY, MIT_GRANT, ZERO_GRANT, scan_licenses, whole_licenses


def test_whole_texts_and_lines(documents):
    rows = [
        (1, "MIT LICENCE\n\nCopyright (c) 2020 Some Person\n\n" + MIT_GRANT.replace(",", " ,").upper()),
        (2, "Some prose.\nReleased under the M.I.T. License\nLicensed under CC-BY-NC 4.0!"),
        (3, "Released under the MIT license."),
        (4, "prose\n\n" + ISC_GRANT + "\n" + ISC_WARRANTY + "\n\nmore prose"),
        (5, "Released under the MIT License and others."),
        (6, None), (7, ""), (8, " . \n"), (None, "Licensed under the Apache License, Version 2.0."), (3, "Released under the MIT license."),
    ]
    found = sorted(((r.doc_id or 0, r.text_license, r.licenses) for r in scan_licenses(documents(rows)).collect()), key=str)
    assert found == sorted([
        (1, "MIT", ["MIT"]), (2, None, ["CC-BY-NC-4.0"]), (3, "MIT", ["MIT"]), (3, "MIT", ["MIT"]), (4, None, ["ISC"]), (5, None, []),
        (6, None, []), (7, None, []), (8, None, []), (0, "Apache-2.0", ["Apache-2.0"]),
    ], key=str)
    assert scan_licenses(documents([])).count() == 0


def test_wrapped_texts(documents):
    texts = {"MIT": MIT_GRANT, "ISC": f"{ISC_GRANT}\n{ISC_WARRANTY}", "0BSD": f"{ZERO_GRANT}\n{ISC_WARRANTY}"}
    statements = ["Copyright (c) 2020 Some Person", "Copyright 2020 Some Person", "Copyright The Some Authors", "(c) Some Person", "© 2020 Some Person"]
    wanted, rows = {}, []
    for width in range(30, 101):
        for name, text in texts.items():
            wrapped = "\n\n".join(textwrap.fill(paragraph, width) for paragraph in text.split("\n"))
            wanted[len(rows)] = name
            rows.append((len(rows), f"{statements[width % len(statements)]}\n\n{wrapped}\n"))
    assert {r.doc_id: r.text_license for r in scan_licenses(documents(rows)).collect()} == wanted


def test_full_texts(documents):
    texts = whole_licenses()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "LGPL-2.1-only", "LGPL-3.0-only", "GPL-2.0-only", "GPL-3.0-only"} <= {name for name, _ in texts}
    wanted, rows = {}, []
    for name, text in texts:
        paragraphs = re.split(r"\n\s*\n", text)
        for width in (None, 50, 72, 90):
            # A copyright statement ends with its line, so paragraphs with one keep their lines.
            whole = text if width is None else "\n\n".join(p if re.search(r"(?im)^\W*copyright \S*[(\[]", p) else textwrap.fill(p, width, break_long_words=False) for p in paragraphs)
            wanted[len(rows)] = name
            rows.append((len(rows), whole))
    bsd = dict(texts)["BSD-3-Clause"].replace("the copyright holder nor", "Some Company nor").replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "SOME COMPANY").replace("\n2. ", "\n* ")
    bsd = re.sub(r"(?m)^[13]\. ", "* ", bsd)
    rows.append((len(rows), f"Copyright (c) 2020, Some Company\nAll rights reserved.\n\n{bsd}"))
    wanted[len(rows) - 1] = "BSD-3-Clause"
    assert {r.doc_id: r.text_license for r in scan_licenses(documents(rows)).collect()} == wanted


def test_rows_are_looked_at_one_by_one(spark, documents):
    rows = [(None, "Released under the MIT License."), (None, "plain prose"), (1, "plain prose"), (1, "Licensed under the MIT License.")]
    found = scan_licenses(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.licenses) for r in found) == [(0, []), (0, ["MIT"]), (1, []), (1, ["MIT"])]


def test_all_texts_are_known_when_loaded_from_an_archive(tmp_path):
    import shutil
    import subprocess
    import sys
    from pathlib import Path

    import tillsight

    package = Path(tillsight.__file__).parent
    archive = shutil.make_archive(str(tmp_path / "package"), "zip", package.parent, package.name)
    count = "from tillsight.llm.licenses import whole_licenses; print(len(whole_licenses()))"
    out = subprocess.run([sys.executable, "-c", f"import sys; sys.path.insert(0, {archive!r}); {count}"], cwd=tmp_path, env={"PATH": ""}, capture_output=True, text=True, check=True)
    assert int(out.stdout) == 3 + len(list((package / "llm" / "license_texts").glob("*.txt")))
