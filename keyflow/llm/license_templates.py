"""Licence wording as templates, and the automata that match them word by word.

Template markup: ``<<beginOptional>>...<<endOptional>>`` may be left out;
``<<var;name=...;words=N>>`` stands for up to N words of any text, and without
``words`` for all text up to the wording that follows it.  Everything else is
mandatory.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import product

#: Words are digits, letters a-z (after lower-casing A-Z) and non-ASCII characters; all else separates them.
WORD_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

NOTICES = {
    "mit": "Released under the MIT License",
    "apache": "Licensed under the Apache License<<beginOptional>>, Version <<var;name=version;words=2>><<endOptional>>",
    "gpl": "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License<<beginOptional>>, version <<var;name=version;words=2>><<endOptional>>",
    "cc0": "Licensed under CC0 <<var;name=version;words=2>>",
}

#: What Creative Commons licences add to attribution, and the ways to write it.
CC_TERMS = {
    "nc": ["NC", "NonCommercial", "Non-Commercial"],
    "sa": ["SA", "ShareAlike", "Share Alike"],
    "nd": ["ND", "NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs", "No Derivative Works"],
}


def creative_commons() -> list[tuple[str, str]]:
    """Label and notice of each Creative Commons licence with attribution, in all ways to write it."""
    notice = "Licensed under <<beginOptional>>the terms of<<endOptional>> <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> %s <<var;name=version;words=2>>"
    kinds = [(), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")]
    return [("-".join(["cc-by", *kind]), notice % " ".join([name, *terms]))
            for kind in kinds for name in ("CC BY", "Creative Commons Attribution") for terms in product(*(CC_TERMS[k] for k in kind))]


BSD_CONDITIONS = """<<beginOptional>>Copyright <<var;name=copyright;words=30>><<endOptional>>
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions
        are met: <<var;name=bullet;words=1>> Redistributions of source code must retain the above copyright notice, this list of conditions and
        the following disclaimer. <<var;name=bullet;words=1>> Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<var;name=holder>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
        LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
        <<var;name=liable>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
        BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
        CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
        ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

LICENSES = {
    "mit": """<<beginOptional>>MIT License<<endOptional>> <<beginOptional>>Copyright <<var;name=copyright;words=30>><<endOptional>>
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next
        paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
        WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var;name=holder>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    "isc": """<<beginOptional>>ISC License<<endOptional>> <<beginOptional>>Copyright <<var;name=copyright;words=30>><<endOptional>>
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
        "AS IS" AND <<var;name=holder>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;name=liable>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
        DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
        TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "apache": """<<beginOptional>>Copyright <<var;name=copyright;words=30>><<endOptional>> Licensed under the Apache License, Version 2.0 (the
        "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
        <<var;name=address>> Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "bsd-2-clause": f"<<beginOptional>>BSD 2-Clause License<<endOptional>> {BSD_CONDITIONS} {BSD_DISCLAIMER}",
    "bsd-3-clause": f"""<<beginOptional>>BSD 3-Clause License<<endOptional>> {BSD_CONDITIONS} <<var;name=bullet;words=1>> Neither the name of
        <<var;name=names>> may be used to endorse or promote products derived from this software without specific prior written
        permission. {BSD_DISCLAIMER}""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with
        this file, You can obtain one at <<beginOptional>>http<<endOptional>> <<beginOptional>>https<<endOptional>>
        <<beginOptional>>www<<endOptional>> mozilla.org/MPL/2.0/""",
}


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_TABLE).split()


@dataclass
class Automaton:
    """States are numbers; ``word`` steps need that word, ``any`` steps take any word, ``skip`` steps take none.

    States in ``until`` stay for any word, except where the given wording stands.
    """

    word: dict[int, tuple[bytes, int]] = field(default_factory=dict)
    any: dict[int, int] = field(default_factory=dict)
    skip: dict[int, list[int]] = field(default_factory=dict)
    until: dict[int, list[bytes]] = field(default_factory=dict)
    end: int = 0

    def closure(self, states: set[int]) -> set[int]:
        todo, found = list(states), set(states)
        while todo:
            for to in self.skip.get(todo.pop(), ()):
                if to not in found:
                    found.add(to)
                    todo.append(to)
        return found

    def match(self, words: list[bytes], start: int) -> int:
        """Where the longest match that begins at ``start`` ends, or -1."""
        states, last = self.closure({0}), -1
        for at in range(start, len(words) + 1):
            if self.end in states:
                last = at
            if at == len(words) or not states:
                break
            now = words[at]
            stay = {s for s in states if (run := self.until.get(s)) and (now != run[0] or words[at : at + len(run)] != run)}
            states = self.closure({step[1] for s in states if (step := self.word.get(s)) and step[0] == now} | {self.any[s] for s in states if s in self.any} | stay)
        return last


def compile_template(template: str) -> tuple[Automaton, list[list[bytes]]]:
    """The automaton of a template, and its mandatory wording as runs of words that follow each other."""
    made, state, opened, runs, region = Automaton(), 0, [], [[]], None
    for part in re.split(r"(<<.*?>>)", template, flags=re.S):
        if region is not None and (part.startswith("<<") or words_of(part)):
            made.until[region], region = words_of("" if part.startswith("<<") else part), None
        if part == "<<beginOptional>>":
            opened.append(state)
            runs.append([])
        elif part == "<<endOptional>>":
            made.skip.setdefault(opened.pop(), []).append(state + 1)
            made.skip.setdefault(state, []).append(state + 1)
            state += 1
        elif part.startswith("<<var") and "words=" not in part:
            made.skip.setdefault(state, []).append(state + 1)
            region, state = state, state + 1
            runs.append([])
        elif part.startswith("<<var"):
            most = int(re.search(r"words=(\d+)", part)[1])
            for i in range(most):
                made.any[state + i] = state + i + 1
                made.skip.setdefault(state + i, []).append(state + most)
            state += most
            runs.append([])
        elif part.startswith("<<"):
            raise ValueError(f"unknown markup: {part}")
        else:
            for word in words_of(part):
                made.word[state] = word, state + 1
                state += 1
                if not opened:
                    runs[-1].append(word)
    if opened or not any(runs):
        raise ValueError("a template needs mandatory wording and an end for each optional region")
    if region is not None or not all(made.until.values()):
        raise ValueError("wording must follow a region without a number of words")
    made.end = state
    return made, [r for r in runs if r]
