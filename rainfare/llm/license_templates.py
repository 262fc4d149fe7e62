"""Default notice templates for the license scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A notice text and the license it declares. Matching ignores case and punctuation."""

    license: str
    text: str


# Common one-line notices and the opening sentences of standard license headers, labelled with SPDX identifiers.
TEMPLATES = (
    Template("AGPL-3.0", "GNU Affero General Public License"),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    Template("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("CC-BY-4.0", "CC BY 4.0"),
    Template("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    Template("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    Template("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    Template("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    Template("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    Template("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    Template("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    Template("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    Template("CC0-1.0", "CC0 1.0 Universal"),
    Template("GPL-2.0", "GNU General Public License, version 2"),
    Template("GPL-2.0", "Free Software Foundation; either version 2"),
    Template("GPL-3.0", "GNU General Public License, version 3"),
    Template("GPL-3.0", "Free Software Foundation, either version 3"),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("LGPL", "GNU Lesser General Public License"),
    Template("MIT", "under the MIT License"),
    Template("MIT", "SPDX-License-Identifier: MIT"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template("Proprietary", "All rights reserved"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
