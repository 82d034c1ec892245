"""License names and standard notice texts used for license detection."""

# Maps the names of the four most common licenses to their labels.
COMMON_LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Maps all supported license names and SPDX identifiers to their labels.
LICENSE_NAMES = {
    **COMMON_LICENSE_NAMES,
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1.0": "cc0",
    "all rights reserved": "all-rights-reserved",
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: Apache": "apache",
    "SPDX-License-Identifier: GPL": "gpl",
    "SPDX-License-Identifier: LGPL": "lgpl",
    "SPDX-License-Identifier: AGPL": "agpl",
    "SPDX-License-Identifier: MPL": "mpl",
    "SPDX-License-Identifier: BSD": "bsd",
}

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
    even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more
    details."""

# Maps each license label to its grant or standard notice text.
LICENSE_NOTICES = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
    "gpl": _GNU_NOTICE.format(name="GNU General Public License"),
    "lgpl": _GNU_NOTICE.format(name="GNU Lesser General Public License"),
    "agpl": _GNU_NOTICE.format(name="GNU Affero General Public License"),
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}
