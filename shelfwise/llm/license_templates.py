"""Text templates for common licenses and license notices.

Words in braces identify the license or its version and are required for a text to match.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text variant of the license whose SPDX identifier is ``license``."""

    license: str
    wording: str


# The public texts of short licenses, and the standard headers of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse} or promote products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and {unencumbered} software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""
_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the {%s} Public
License as published by the Free Software Foundation, either version {%s} of the License, or (at
your option) any later version.
"""
_GNU_NOTICE = "licensed under the {%s} Public License, version {%s}"
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General", "2"),
    "GPL-3.0": ("GNU General", "3"),
    "LGPL-2.1": ("GNU Lesser General", "2.1"),
    "LGPL-3.0": ("GNU Lesser General", "3"),
    "AGPL-3.0": ("GNU Affero General", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

COMMON_LICENSES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}"),
    Template("MPL-2.0", _MOZILLA_HEADER),
    Template("Unlicense", _UNLICENSE),
    Template("CC0-1.0", "dedicated to the public domain under {CC0} 1.0"),
    Template("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    *(
        Template(name, "%s under the {%s License}" % (verb, name))
        for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")
        for verb in ("Licensed", "Released")
    ),
    *(
        Template(name, wording % format_args)
        for name, format_args in _GNU_LICENSES.items()
        for wording in (_GNU_HEADER, _GNU_NOTICE)
    ),
    *(
        Template(f"CC-{short_name}-{version}", wording)
        for short_name, full_name in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
        for wording in (
            "Licensed under {CC %s %s}" % (short_name, version),
            "licensed under a {Creative Commons %s %s} International License"
            % (full_name, version),
        )
    ),
)
