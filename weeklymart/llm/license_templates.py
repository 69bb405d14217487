"""Text templates for common public licences and their notices, keyed by SPDX identifier.

Long licences are matched by their title, by distinctive excerpts, and by the standard header that they ask authors to
add to each file.
"""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The names under which each licence is cited.
LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
}
# Keep these short so that they cannot match a passage that lacks the licence name.
CITATION_FORMATS = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "source code is licensed under the {}",
    "under the {} found in the LICENSE file",
    "and is released under the {}",
    "this file to you under the {}",
    "under the terms of the {}",
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as
published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have received
a copy of the {0} along with this program."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

LICENSE_TEXTS = {
    "AGPL-3.0": _GNU_NOTICE.format("GNU Affero General Public License", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(
        """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission."""
    ),
    "GPL-2.0": _GNU_NOTICE.format("GNU General Public License", "2"),
    "GPL-3.0": _GNU_NOTICE.format("GNU General Public License", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "LGPL-2.1": _GNU_NOTICE.format("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("GNU Lesser General Public License", "3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Common file headers, plus excerpts from licences whose full text may not include their own notice.
PASSAGES = (
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "Apache-2.0",
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the
        NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF
        licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "CC0-1.0",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
        rights to this software to the public domain worldwide. This software is distributed without any warranty.""",
    ),
    (
        "CC0-1.0",
        """For these and/or other purposes and motivations, and without any expectation of additional consideration or
        compensation, the person associating CC0 with a Work (the "Affirmer"), to the extent that he or she is an owner
        of Copyright and Related Rights in the Work, voluntarily elects to apply CC0 to the Work and publicly distribute
        the Work under its terms, with knowledge of his or her Copyright and Related Rights in the Work and the meaning
        and intended legal effect of CC0 on those rights.""",
    ),
    (
        "LGPL-3.0",
        """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of
        the GNU General Public License, supplemented by the additional permissions listed below.""",
    ),
    ("MIT", "the MIT License: https://www.opensource.org/licenses/mit-license.php"),
    ("MIT", "The .NET Foundation licenses this file to you under the MIT license."),
    ("MIT", "governed by an MIT-style license"),
)

TEMPLATES = (
    *LICENSE_TEXTS.items(),
    *PASSAGES,
    *(
        (license_id, f"{tag}: {license_id}")
        for license_id in LICENSE_NAMES
        for tag in ("SPDX-License-Identifier", "License")
    ),
    *(
        (license_id, citation_format.format(name))
        for license_id in LICENSE_NAMES
        for name in LICENSE_NAMES[license_id]
        for citation_format in CITATION_FORMATS
    ),
)
