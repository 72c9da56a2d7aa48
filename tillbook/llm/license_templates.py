"""License notice templates, labelled with SPDX identifiers where available."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license identifier and one variant of its notice text."""

    license: str
    wording: str


# The operative clauses of the standard license texts and file headers.
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_GNU = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)

# Supported GNU and Creative Commons licenses and their versions.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("Apache-2.0", "under the Apache License, Version 2.0"),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-2-Clause", "under the BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_NO_ENDORSEMENT}"),
    LicenseTemplate("BSD-3-Clause", "under the BSD 3-Clause License"),
    LicenseTemplate(
        "MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    *(
        template
        for spdx, name, version in _GNU_LICENSES
        for template in (
            LicenseTemplate(f"{spdx}-only", f"under the {name}, version {version}"),
            LicenseTemplate(
                f"{spdx}-or-later", _GNU.format(name=name, version=version)
            ),
        )
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", wording)
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for wording in (
            f"under CC {code} {version}",
            f"Creative Commons {name} {version}",
        )
    ),
)

# Keyword prefixes that signal a possible license notice nearby. Every template contains at least one.
CUES = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "redistribut",
    "software",
    "public domain",
    "commons",
    "cc by",
    "cc-by",
)

# Words that change the license terms when added to or removed from a template.
NEGATIONS = frozenset({"neither", "never", "no", "non", "nor", "not", "without"})
QUALIFIERS = frozenset(
    "affero apache bsd commercial except later lesser mit mozilla nc nd noderivatives noncommercial only sa "
    "sharealike".split()
)
