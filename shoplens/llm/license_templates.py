"""Text templates for licence detection."""

import math
import re
from dataclasses import dataclass
from functools import cached_property

# Words consist of ASCII letters, digits and any non-ASCII characters. Separators are listed individually because
# Java's regex engine matches a list of single characters faster than several ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(0x80) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class Template:
    """A licence text that matches when at least a ``min_coverage`` fraction of its words appear in order."""

    name: str
    label: str
    text: str
    min_coverage: float = 1.0

    @cached_property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.encode().lower().decode())

    @property
    def needed_words(self) -> int:
        return math.ceil(self.min_coverage * len(self.words))

    @property
    def drift(self) -> int:
        """Maximum alignment shift, in words, that insertions and deletions may cause within a match."""
        return len(self.words) - self.needed_words


BASE_PHRASES = (
    Template("mit phrase", "mit", "under the MIT license"),
    Template("apache phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc phrase", "cc-by-nc", "CC BY-NC"),
)

# Common short references to licences, and the opening words of their standard notices.
TEMPLATES = (
    *BASE_PHRASES,
    Template("cc-by-sa phrase", "cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd phrase", "cc-by-nd", "CC BY-ND"),
    Template("cc0 phrase", "cc0", "CC0 1.0 Universal"),
    Template("gpl-2 phrase", "gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3 phrase", "gpl-3", "GNU General Public License, version 3"),
    Template("lgpl phrase", "lgpl", "GNU Lesser General Public License"),
    Template("agpl phrase", "agpl", "GNU Affero General Public License"),
    Template("reservation", "all-rights-reserved", "All rights reserved"),
    Template(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
        0.8,
    ),
    Template(
        "apache notice",
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.8,
    ),
    Template(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
        0.8,
    ),
    Template(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.8,
    ),
    Template(
        "mpl notice",
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        0.8,
    ),
    Template(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.8,
    ),
)
