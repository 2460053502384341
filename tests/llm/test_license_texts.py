"""Common licences and their usual notices."""

import textwrap

from retailstar.llm import licenses
from tests.llm.test_operators import frame


def test_common_licences_and_notices(spark):
    known = licenses.known_licenses(spark)
    texts = {}
    for r in known.collect():
        texts.setdefault(r.license, r.text)
    whole = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "CC0-1.0"]
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
              "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")
    commented = "/*\n * A tool.\n *\n" + textwrap.indent(textwrap.fill(notice, 70), " * ") + "\n *\n * More.\n */"
    docs = [*(texts[name].upper() for name in whole), commented, "x\n# SPDX-License-Identifier: MPL-2.0\ny", "x\nLicensed under the BSD 3-Clause License\ny"]
    rows = {r.doc_id: r for r in licenses.license_texts(frame(spark, docs), known).collect()}
    assert [rows[k].license for k in range(1, 9)] == whole
    assert [rows[k].notices for k in range(9, 12)] == [["GPL-2.0"], ["MPL-2.0"], ["BSD-3-Clause"]]
