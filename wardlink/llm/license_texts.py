"""One-line notice and standard header templates for common licences, keyed by SPDX id."""

# Means only that no licence is granted, so any other detected licence takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation; either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""


def _notice_templates(*names: str) -> tuple[str, ...]:
    prefixes = (
        "",
        "Licensed under ",
        "Released under the ",
        "This work is licensed under the ",
    )
    return tuple(prefix + name for name in names for prefix in prefixes)


def _gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return (
        *_notice_templates(f"{name}, version {version}"),
        _GNU_HEADER.format(name=name, version=version),
    )


def _creative_commons_templates(abbreviation: str, name: str) -> tuple[str, ...]:
    return _notice_templates(
        f"CC {abbreviation} 4.0", f"Creative Commons {name} 4.0 International License"
    )


_LICENSE_TEXTS = {
    "MIT": (*_notice_templates("MIT License"), _MIT_GRANT),
    "Apache-2.0": (
        *_notice_templates("Apache License, Version 2.0", "Apache 2.0 License"),
        _APACHE_HEADER,
    ),
    "BSD-2-Clause": (*_notice_templates("BSD 2-Clause License"), _BSD_GRANT),
    "BSD-3-Clause": (
        *_notice_templates("BSD 3-Clause License"),
        f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
    ),
    "ISC": (*_notice_templates("ISC License"), _ISC_GRANT),
    "MPL-2.0": (
        *_notice_templates("Mozilla Public License, Version 2.0"),
        _MOZILLA_HEADER,
    ),
    "GPL-2.0": _gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3"),
    "LGPL-2.1": _gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_templates("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_templates("GNU Affero General Public License", "3"),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": _notice_templates("CC0 1.0 Universal"),
    "Unlicense": (*_notice_templates("Unlicense"), _UNLICENSE_GRANT),
}

TEMPLATES = {
    **{
        name: (f"SPDX-License-Identifier: {name}", *texts)
        for name, texts in _LICENSE_TEXTS.items()
    },
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
}
