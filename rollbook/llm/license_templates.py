"""Templates for common license texts and notices, labelled with SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. A license may have multiple templates."""

    license: str
    text: str


# The operative paragraphs of the short licenses, and the standard headers of the long ones.
_PARAGRAPHS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
        Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}
_THIRD_BSD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License"""

# One-line notices.
_NOTICES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0",),
    "ISC": ("under the ISC License",),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": ("under the MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0",),
}
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def common_templates() -> list[Template]:
    """Return paragraphs, notices and SPDX tags for the licenses most common in code and web text."""
    templates = [Template(*paragraph) for paragraph in _PARAGRAPHS.items()]
    templates.append(
        Template("BSD-3-Clause", f"{_PARAGRAPHS['BSD-2-Clause']} {_THIRD_BSD_CLAUSE}")
    )
    templates += [
        Template(license_id, text)
        for license_id, texts in _NOTICES.items()
        for text in texts
    ]
    for license_id, (name, version) in _GNU_LICENSES.items():
        templates.append(Template(license_id, f"{name}, version {version}"))
        templates.append(
            Template(license_id, _GNU_HEADER.format(name=name, version=version))
        )
    for code, terms in _COMMONS_TERMS.items():
        for version in ("3.0", "4.0"):
            for name in (f"CC {code}", f"Creative Commons {terms}"):
                templates.append(Template(f"CC-{code}-{version}", f"{name} {version}"))
    license_ids = sorted({template.license for template in templates})
    return templates + [
        Template(license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in license_ids
    ]
