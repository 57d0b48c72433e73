"""Digests (``license_scan.text_digest``) of entire licences, with and without what follows their terms."""

LICENSE_DIGESTS = {
    "3a6a5b80117097f9ed4fa1120cd5ef40014cb2e43b7bd244d5012b1385045ebf": "Apache-2.0",
    "6b0a893a17e753646eca16bf0558793d30e49647c3632e58b4aed95345e77a96": "Apache-2.0",
    "b4a72af8f53889617fd9643c8b682e98b46b9c10e67f6fab5228ce4f6b8bc300": "Apache-2.0",
    "b2fc78dd71cf6016f77b6e6cec3ea3d91c353325102475bc10d8f405d856100e": "Artistic-1.0",
    "d80fdd9e74941a5865607c0d44bb71366ebe5c1b48e1b238614b076c7a6c12ff": "BSD-3-Clause",
    "36fb177c27b4acb0f0382d5a634f09e1418f3d015c5990b114ad2e2ce5e1d33d": "CC0-1.0",
    "0b580eba06e89423fa61900033afb7168ece153de999571618d21947ba721f54": "GFDL-1.2",
    "4922a9424bd71be903d514e7cc6067cb285bb2bf409493d2bcfbe7d877b60abc": "GFDL-1.3",
    "7cb326ad997b1c27daab44363eb991238d62349204e15761400eb40a91495b1b": "GPL-1.0",
    "b348228d362539f963b0316c0ea5f8b7e43d3c3a2ad5a837d833441b35aec32d": "GPL-1.0",
    "fe65e8b774d7c15cbfb9c91f25aa5cb4d0e6503aa820120865364541653f865f": "GPL-1.0",
    "68cd7debde27866483041771cb9a4e3cd415b73532ecaece21eb3f3b265c82c3": "GPL-2.0",
    "a19954d6121506b1bcb207965328120f9a3b1b33b55a8ec56653b805521de96d": "GPL-2.0",
    "b4b1f9a1f017f79c1a955524fead1d2de489bc7296c1813c6b126ef7e180e830": "GPL-2.0",
    "1490563002aaf9fb793de99c656745334bc456381015be722bd405ac75bdb99c": "GPL-3.0",
    "a0cbf64e64f875e5b9e65f7cb068245100a53e034da7a10d530a95087df4f7d5": "GPL-3.0",
    "b1f3273e1557f5de27e820190f13f322978965ca2d8ccfa3ed6a77e2e77110bb": "GPL-3.0",
    "7888bc659ae558f10ee4ea15fa386eac2839ab5d733c486d0d12fece72c7555e": "LGPL-2.0",
    "9d955d70308f7aa426f38b2cfbd5f0440f8fc64de624b8869095e39f3c2f51d7": "LGPL-2.0",
    "ba6f0c36b9a226878e425ae54eebced463ca4b538c2a1684463c2dce1b18016f": "LGPL-2.0",
    "60d0a7e7dad6ed8e815be2a92bc2993ab48e926647ce975c14d4138e8abb1a5c": "LGPL-2.1",
    "a77eceb73069b0563956057ae21a68d068a7a355bb0a25800e6dfed453510ecb": "LGPL-2.1",
    "fa9ec21425d57febb74d229a1e7bb568456bdc09ac0845e8a45c2d3ab8d4e48d": "LGPL-2.1",
    "895a4d86279f86ebd4c034f8af0aab02be8fec08b0cc7890d2ddeb4ac4c7ad23": "LGPL-3.0",
    "237a633e8af639ed677242acd222ce86a3edcd8ce1dbfae6985c065dce8fbae4": "MPL-1.1",
    "f893c8ae916adea1ad10c2646106d0b5acd0b6bc5a3018143993c3612c327cce": "MPL-2.0",
}
