import random
import re

import pytest

from keyflow.llm.license_scan import PHRASES, scan_licenses
from keyflow.llm.license_templates import LICENSES, compile_template, words_of


def plain(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), sorted({x for _, x in found})


def test_phrases_match_a_plain_search(make):
    rng = random.Random(1)
    parts = ["MIT", "License", "license", "Apache", "general", "Public", " ", "\n- ", ", ", "é", "ſ", "K", "licenses", "2", " mit license mit license "]
    rows = [(i, "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(30)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "mit license " * 30000), (None, "MIT-License"), (403, "x"), (403, "x")]
    got = scan_licenses(make(rows)).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, *plain(t)) for i, t in rows), key=str)


def mit(holder="THE AUTHORS", title="MIT License\n\nCopyright (c) 2020 Jane Doe\n\n", word="merge"):
    text = re.sub(r"<<beginOptional>>.*?<<endOptional>>", "", re.sub("<<var;name=holder.*?>>", holder, LICENSES["mit"]), flags=re.S)
    return title + re.sub(r"<<.*?>>", "", text).replace("merge", word)


def test_whole_licences(make):
    rows = [(1, f"Some code. {mit()} More text."), (2, mit(holder="ACME", title="")), (3, mit(word="blend", title="")), (4, mit().replace("Permission", "Permission now")),
            (5, "# Licensed under the Apache License, Version 2.0."), (6, "Licensed under CC BY-NC 4.0"), (7, mit(holder="X AND BE " * 70)), (8, f"{mit()} {mit()}")]
    got = {r.doc_id: r for r in scan_licenses(make(rows)).collect()}
    assert [got[i].labels for i in range(1, 9)] == [["mit"], ["mit"], [], ["mit"], ["apache"], ["cc-by-nc"], ["mit"], ["mit"]]
    assert (got[1].matches[0].first, got[1].matches[0].last) == (2, got[1].n_words - 2)
    assert [len(got[i].matches) for i in range(1, 9)] == [1, 1, 0, 0, 1, 1, 1, 2]
    assert 0 == got[3].score < got[4].score < got[5].score < got[1].score < 1


ISC = """Copyright (c) 2020, Jane Doe

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD = """Copyright (c) 2020, Jane Doe. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
  documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS
BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission."""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file,
You can obtain one at https://mozilla.org/MPL/2.0/. */"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may
obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
License for the specific language governing permissions and limitations under the License."""


def test_wording_counts_to_the_last_sentence(make):
    texts = [ISC, ISC.replace("SPECIAL, ", ""), ISC[:ISC.index("IN NO EVENT")], BSD.format(""), BSD.format(NAMES), BSD.format("3. Pay me."), BSD.format("").replace("EVEN IF", "IF"), MPL, MPL.replace("MPL was not", "MPL was")]
    got = {r.doc_id: r.labels for r in scan_licenses(make(list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(len(texts))] == [["isc"], [], [], ["bsd-2-clause"], ["bsd-3-clause"], [], [], ["mpl-2.0"], []]
    whole, cut = (r.score for r in scan_licenses(make([(1, APACHE), (2, APACHE[:APACHE.index("See the")])])).orderBy("doc_id").collect())
    assert whole > 0.99 > cut


def test_creative_commons_notices(make):
    notices = {
        "Licensed under CC BY 4.0": "cc-by", "licensed under a CC-BY-SA 3.0 license": "cc-by-sa", "Licensed under CC BY-ND": "cc-by-nd", "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd", "Licensed under CC0 1.0": "cc0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "licensed under the terms of the Creative Commons Attribution-Share Alike 3.0 license": "cc-by-sa",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(make(list(enumerate(notices)))).collect()}
    assert [got[i] for i in range(len(notices))] == [[label] for label in notices.values()]


def test_template_regions():
    automaton, runs = compile_template("a <<beginOptional>>b <<var;name=x;words=2>> c<<endOptional>> d <<var;name=y;words=1>>")
    ends = {t: automaton.match(words_of(t), 0) for t in ("a d", "a b c d", "a b x c d", "a b x y c d z", "a b x y z c d", "a b d", "d", "a d z z")}
    assert ends == {"a d": 2, "a b c d": 4, "a b x c d": 5, "a b x y c d z": 7, "a b x y z c d": -1, "a b d": -1, "d": -1, "a d z z": 3}
    assert runs == [[b"a"], [b"d"]]
    automaton, runs = compile_template("a <<var;name=x>> b c <<var;name=y;words=1>>")
    assert {t: automaton.match(words_of(t), 0) for t in ("a b c", "a x b b c z z", "a b c b c", "a b x")} == {"a b c": 3, "a x b b c z z": 6, "a b c b c": 4, "a b x": -1}
    for wrong in ("<<beginOptional>>a", "a <<var;name=x>>", "a <<var;name=x>> <<var;name=y;words=1>> b"):
        with pytest.raises(ValueError):
            compile_template(wrong)


def test_empty_table_and_clashing_columns(make):
    assert scan_licenses(make([])).count() == 0
    assert scan_licenses(make([(1, "x")]).selectExpr("*", "'old' as score", "5 as place")).select("score", "place").collect() == [(0.0, 5)]
