"""Notices and short licence texts in common use, by their SPDX names.

Reserved rights, which have no SPDX name, are called All-Rights-Reserved.
"""

_GNU = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
        "either version {} of the License, or (at your option) any later version")
_CC_KINDS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}


def _licensed_under(*names: str) -> list[str]:
    return [f"{verb} under {name}" for name in names for verb in ("Licensed", "Released", "Distributed")]


NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
        "Distributed under the MIT License",
    ],
    "GPL-3.0": [
        *_licensed_under("the GNU General Public License, version 3"),
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "GPL-2.0": [
        *_licensed_under("the GNU General Public License, version 2"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "AGPL-3.0": [
        *_licensed_under("the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the GNU AGPLv3", "the AGPLv3", "AGPL-3.0"),
        "This program is free software: " + _GNU.format("Affero General Public License", 3),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "LGPL-3.0": [
        *_licensed_under("the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the GNU LGPLv3", "the LGPLv3", "LGPL-3.0"),
        "This program is free software: " + _GNU.format("Lesser General Public License", 3),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "LGPL-2.1": [
        *_licensed_under("the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "the GNU LGPLv2.1", "the LGPLv2.1", "LGPL-2.1"),
        "This library is free software; " + _GNU.format("Lesser General Public License", 2.1),
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "LGPL-2.0": [
        *_licensed_under("the GNU Library General Public License, version 2"),
        "This library is free software; " + _GNU.format("Library General Public License", 2),
        "GNU Library General Public License Version 2, June 1991",
    ],
    "BSL-1.0": [
        *_licensed_under("the Boost Software License, Version 1.0"),
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)",
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        'covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software',
    ],
    "BUSL-1.1": [
        *_licensed_under("the Business Source License 1.1", "the Business Source License, version 1.1", "BSL 1.1", "the BSL 1.1"),
        "Use of this software is governed by the Business Source License included in the LICENSE file",
        'The Business Source License (this document, or the "License") is not an Open Source license',
        "The Licensor hereby grants you the right to copy, modify, create derivative works, redistribute, and make non-production use of the Licensed Work",
    ],
    "EPL-2.0": [
        *_licensed_under("the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0"),
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
        "https://www.eclipse.org/legal/epl-2.0",
        "Eclipse Public License - v 2.0",
    ],
    "EPL-1.0": [
        *_licensed_under("the Eclipse Public License 1.0", "the Eclipse Public License, version 1.0", "the Eclipse Public License v1.0"),
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this "
        "distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
        "Eclipse Public License - v 1.0",
    ],
    "Unlicense": [
        *_licensed_under("the Unlicense"),
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means",
    ],
    "CC0-1.0": [
        *_licensed_under("CC0", "CC0 1.0", "the CC0 1.0 Universal license", "a Creative Commons Zero license"),
        "This work is marked with CC0 1.0",
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to",
        "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the work "
        "worldwide under copyright law, including all related and neighboring rights, to the extent allowed by law",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "Zlib": [
        *_licensed_under("the zlib license"),
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions",
    ],
    "Artistic-2.0": [*_licensed_under("the Artistic License 2.0", "the Artistic License, version 2.0")],
    "OFL-1.1": [
        "This Font Software is licensed under the SIL Open Font License, Version 1.1",
        *_licensed_under("the SIL Open Font License, Version 1.1"),
    ],
    "EUPL-1.2": [
        *_licensed_under("the EUPL, Version 1.2", "the EUPL 1.2", "the European Union Public Licence, version 1.2"),
    ],
    "WTFPL": [
        *_licensed_under("the WTFPL"),
        "Do What The Fuck You Want To Public License",
    ],
    "All-Rights-Reserved": ["All rights reserved", "Tous droits réservés", "Alle Rechte vorbehalten", "Todos los derechos reservados"],
} | {
    f"CC-{kind}-{version}": [
        *_licensed_under(f"CC {kind} {version}", f"a Creative Commons {words} {version} license"),
        f"This work is licensed under a Creative Commons {words} {version} {scope} License",
    ]
    for version, scope in _CC_VERSIONS.items() for kind, words in _CC_KINDS.items()
}
