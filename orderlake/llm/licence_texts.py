"""Texts and notices of common open licences, as their authors publish them."""

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""

ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software.

3. This notice may not be removed or altered from any source distribution.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""

UNLICENSE = """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
copyright interest in the software to the public domain. We make this dedication for the benefit of the public
at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

BOOST = """
Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties
to whom the Software is furnished to do so, all subject to the following:

The copyright notices in the Software and this entire statement, including the above license grant, this
restriction and the following disclaimer, must be included in all copies of the Software, in whole or in part, and
all derivative works of the Software, unless such copies or derivative works are solely in the form of
machine-executable object code generated by a source language processor.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL
THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.
"""

#: (licence, text) of whole licences and file headers.
TEXTS = [
    ("MIT", MIT),
    ("MIT", f"MIT License\n{MIT}"),
    ("MIT", f"The MIT License (MIT)\n{MIT}"),
    ("ISC", ISC),
    ("ISC", f"ISC License\n{ISC}"),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER),
    ("Zlib", ZLIB),
    ("Zlib", f"zlib License\n{ZLIB}"),
    ("Apache-2.0", APACHE_HEADER),
    ("Unlicense", UNLICENSE),
    ("Unlicense", f"{UNLICENSE}\nFor more information, please refer to <https://unlicense.org>"),
    ("Unlicense", f"{UNLICENSE}\nFor more information, please refer to <https://unlicense.org/>"),
    ("BSL-1.0", BOOST),
    ("BSL-1.0", f"Boost Software License - Version 1.0 - August 17th, 2003\n{BOOST}"),
]

#: MD5 digests of the canonical form (:func:`orderlake.llm.licences.canonical`) of longer licences: with and
#: without the appendix on how to apply them, in lines as published and with each paragraph in one line.
LONG_TEXTS = {
    "Apache-2.0": """
        157e07fc7a377a56354ba8de489b7546
        c397223781a5a71350e776c8b27882aa
        1b22b13f09c7885dd689e759a0575834
        c945b0a8d598a9c0ca39e04585b72fc1
    """,
    "GPL-1.0": """
        738cc3b112640d95d4cd79a58967ecea
        bbc56cff7140c8c3cd4b868fb25de455
        dbf3c47f5a8f127e58d08cabc1ebb916
        3aecf3f85b2a7e1cf719c688a1c214fa
    """,
    "GPL-2.0": """
        e374d0b43c25aed1a2b28951fe92a546
        c87461d4dc2703de84305277d25c82d8
        cbb3451938de95cbb302d3c10690ede8
        b8444fd08fb20cd8d245a1c56739b50b
    """,
    "GPL-3.0": """
        057f186a69ca5796ed5fd60ffc00e686
        bd6f8bc415c5aa9e7c23dc0e19215f22
        9622e348e3655fc913d2a9a03f2362b1
        2ae5765f3e9def05b0d98370c5a5657d
    """,
    "LGPL-2.0": """
        63ac11b5b2fcfe811ff161b9e5def0c5
        999f5b95aaa9362eae0bf3cb0eb7581c
        1389f4e6c9257fffaaa58a4ba72e4209
        53c7c83fea2ab2dfecbf363917d53a22
    """,
    "LGPL-2.1": """
        b0e44c745072418c0ff11407a0bc4ffc
        b438fe0ce082f3615cf69a492dbc792f
        ea4739ccf5314c5f636f979cc03259e2
        a40966c05dddcd43bfccd88fd4e2cfe7
    """,
    "LGPL-3.0": """
        b31b7335bc37919e8cdd79154e04d88d
        087dc82eb7c367aa4297b1f0bb1c2c21
    """,
    "MPL-1.1": """
        b7edc06df79bc44a04f12befb8111960
        78c2a2394a9705d36b95f4476aedc69c
    """,
    "MPL-2.0": """
        0d0c617863ffeb16c5cb1f094c2d68b2
        962672b78726df77c335553d9268a3b3
    """,
    "CC0-1.0": """
        d2a76f70ce19809695b7fb93c6241c23
    """,
    "GFDL-1.2": """
        9a38655018a1098ad1c3a2d17a9b247c
        224452953f63cffb04c3cae95491c768
    """,
    "GFDL-1.3": """
        b6d09ad6a86aff6553bf4a4e285dfb03
        9cdd763069eb3566be1c54fb64ce484b
    """,
    "Artistic-1.0-Perl": """
        7fcf35f5ad3314fa9254c4e56baaceb8
        01297679267ad921516667ccd889865e
    """,
}

#: (SPDX id, name) of licences that short notices name, alone in a line or text.
NAMES = [
    ("MIT", "the MIT License"),
    ("MIT", "MIT"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache-2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (f"CC-{kind}-{version}", f"CC {kind} {version}")
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    ),
]

#: What a notice says before the licence's name.
OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This software is licensed under",
    "This project is licensed under",
    "This file is licensed under",
    "SPDX-License-Identifier:",
)

KNOWN_DIGESTS = [(spdx, digest) for spdx, digests in LONG_TEXTS.items() for digest in digests.split()]
KNOWN = TEXTS + [(spdx, f"{opening} {name}") for spdx, name in NAMES for opening in OPENINGS]
