"""Templates for licence detection: licence names and the opening words of their standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the licence ``label``. ``weight`` is the score of a perfect match.

    Without ``key_phrases``, the whole text must match word for word. Otherwise only the key phrases must, and the rest
    may differ slightly, since real notices vary.
    """

    label: str
    text: str
    weight: float
    key_phrases: tuple[str, ...] = ()


FAMILY_NAMES = (
    Template("gpl", "GNU General Public License", 0.5),
    Template("apache", "Apache License", 0.5),
    Template("cc-by", "CC BY", 0.5),
    Template("mit", "MIT License", 0.5),
)

OTHER_NAMES = (
    Template("gpl-2.0", "GNU General Public License, version 2", 0.7),
    Template("gpl-3.0", "GNU General Public License, version 3", 0.7),
    Template("lgpl", "GNU Lesser General Public License", 0.5),
    Template("agpl", "GNU Affero General Public License", 0.5),
    Template("apache-2.0", "Apache License, Version 2.0", 0.7),
    Template("mpl", "Mozilla Public License", 0.5),
    Template("cc-by", "Creative Commons Attribution", 0.5),
    Template("cc-by-nc", "CC BY-NC", 0.7),
    Template("cc-by-nd", "CC BY-ND", 0.7),
    Template("cc-by-sa", "CC BY-SA", 0.7),
    Template("cc0", "CC0 1.0", 0.7),
    Template("all-rights-reserved", "All rights reserved", 0.4),
)

# The standard notice that each licence's steward publishes for use in licensed files.
NOTICES = (
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        1.0,
        ("GNU General Public License", "redistribute it and/or modify"),
    ),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        1.0,
        ("Apache License, Version 2.0", "except in compliance with the License"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        1.0,
        ("Permission is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        1.0,
        ("source and binary forms", "are permitted provided that"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        1.0,
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        1.0,
        ("Mozilla Public License, v. 2.0", "subject to the terms"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        1.0,
        ("free and unencumbered", "into the public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES
